"""Code dictionaries of the order book, as column expressions.

The dictionaries are data: callers may pass their own mapping; the defaults are the labels the
investigation report has always shown.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channel id -> label: 9 pay-later partner, 10 credit-score partner, 19 iOS app,
# 22 Android app, the mini-program ids; anything else (NULL included) is "other".
CHANNEL_LABELS = {9: "花呗", 10: "芝麻", 19: "ios", 22: "安卓"}
MINI_PROGRAM_CHANNELS = (31, 33, 34, 36, 37, 39, 46, 50)
MINI_PROGRAM_LABEL = "小程序"
OTHER_CHANNEL_LABEL = "其他"

# Order lifecycle status code -> label (full-width punctuation as stored); other codes are NULL.
TRADE_STATUS_LABELS = {
    0: "初始状态",
    1: "待支付（订单提交）",
    2: "租金未支付自动关闭",
    3: "待发货（支付完成）",
    4: "拣货中",
    5: "已发货",
    6: "交易成功",
    7: "交易取消（客服取消）",
    8: "已退货",
    9: "结束",
    10: "已收货",
    11: "租金已付，保险未支付（流程限制，不会出现该状态）",
    12: "保险已支付，租金未支付",
    13: "待授权",
    14: "维修中",
    15: "退货中",
    22: "保险未支付自动关闭",
    23: "用户关闭订单",
    25: "客服审核中",
    26: "还机中",
    27: "已买断",
    28: "还机成功",
    29: "还机失败",
    30: "逾期",
    31: "租金逾期",
    72: "交易取消（客户取消）",
}

# Rental type: 1 is a long rental, anything else a short one.
LONG_RENTAL_LABEL, SHORT_RENTAL_LABEL = "长租", "短租"
# New-customer flag: 1 is a new customer, anything else a returning one.
NEW_USER_LABEL, RETURNING_USER_LABEL = "新户", "旧户"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_channel(channel_id, labels: dict | None = None,
                   mini_programs=MINI_PROGRAM_CHANNELS) -> Column:
    """Channel id to its label; unknown or NULL ids give the "other" label, never NULL."""
    c = _col(channel_id)
    expr = None
    for code, label in (labels or CHANNEL_LABELS).items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    expr = expr.when(c.isin(*mini_programs), MINI_PROGRAM_LABEL)
    return expr.otherwise(OTHER_CHANNEL_LABEL)


def decode_trade_status(status, labels: dict | None = None) -> Column:
    """Lifecycle status code to its label through a literal map; unlisted codes and NULL give NULL."""
    mapping = labels or TRADE_STATUS_LABELS
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    c = _col(status)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.try_element_at(table, c))


def decode_order_type(order_type) -> Column:
    """1 is a long rental; anything else, NULL included, a short one."""
    return F.when(_col(order_type) == 1, LONG_RENTAL_LABEL).otherwise(SHORT_RENTAL_LABEL)


def decode_new_user(flag) -> Column:
    """1 is a new customer; anything else, NULL included, a returning one."""
    return F.when(_col(flag) == 1, NEW_USER_LABEL).otherwise(RETURNING_USER_LABEL)


def order_month(ts) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")
