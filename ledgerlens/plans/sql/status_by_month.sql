-- Lifecycle status mix per month of order creation.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL)
SELECT strftime(dt_created, '%Y-%m') AS order_month,
       CASE status WHEN 0 THEN '初始状态' WHEN 1 THEN '待支付（订单提交）' WHEN 2 THEN '租金未支付自动关闭'
            WHEN 3 THEN '待发货（支付完成）' WHEN 4 THEN '拣货中' WHEN 5 THEN '已发货' WHEN 6 THEN '交易成功'
            WHEN 7 THEN '交易取消（客服取消）' WHEN 8 THEN '已退货' WHEN 9 THEN '结束' WHEN 10 THEN '已收货'
            WHEN 11 THEN '租金已付，保险未支付（流程限制，不会出现该状态）' WHEN 12 THEN '保险已支付，租金未支付'
            WHEN 13 THEN '待授权' WHEN 14 THEN '维修中' WHEN 15 THEN '退货中' WHEN 22 THEN '保险未支付自动关闭'
            WHEN 23 THEN '用户关闭订单' WHEN 25 THEN '客服审核中' WHEN 26 THEN '还机中' WHEN 27 THEN '已买断'
            WHEN 28 THEN '还机成功' WHEN 29 THEN '还机失败' WHEN 30 THEN '逾期' WHEN 31 THEN '租金逾期'
            WHEN 72 THEN '交易取消（客户取消）' ELSE NULL END AS trade_status,
       count(*) AS n_orders
FROM o GROUP BY ALL
