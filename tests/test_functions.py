"""Hand-written edge cases for the column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.functions.codes import decode_channel, decode_new_user, decode_order_type, decode_trade_status
from ledgerlens.functions.normalize import address_norm, id_card_norm, phone_norm
from ledgerlens.functions.profile_json import is_strict_object, with_profile_fields

AS_OF = dt.date(2019, 8, 14)


def test_profile_json_leaf_text(spark):
    docs = [('{"user_basic":{"age":31}}', "31"), ('{"user_basic":"{\\"age\\":31}"}', "31"),
            ('{"user_basic":{"age":true}}', "true"), ('{"user_basic":{"age":1.50}}', "1.5"),
            ('{"user_basic":{"age":[{"a": 1}, 2]}}', '[{"a":1},2]'), ('{"user_basic":{"age":null}}', None),
            ('{"user_basic":{}}', None), ('{"user_basic":{"Age":3}}', None), ('{"user_basic":{"age":3}', None),
            ("not json", None), (None, None), ("{'user_basic':{'age':3}}", None),
            ('{"user_basic":{"age":3}} trailing', None)]
    df = spark.createDataFrame([(d,) for d, _ in docs], "content string")
    got = with_profile_fields(df, "content", ["content"]).select("age").collect()
    assert [r.age for r in got] == [w for _, w in docs]
    valid = df.select(is_strict_object("content").alias("v")).collect()
    assert [r.v for r in valid] == [True, True, True, True, True, True, True, True, False, False, False, False, False]


def test_only_wanted_profile_fields_are_parsed(spark):
    text = '{"user_name":"a","user_basic":{"age":31,"gender":"f"},"history_org":"{\\"others_cnt\\":2}"}'
    df = spark.createDataFrame([(text,)], "content string")
    some = with_profile_fields(df, "content", [], ["user_name", "others_cnt"])
    assert [r.asDict() for r in some.collect()] == [{"user_name": "a", "others_cnt": "2"}]
    assert "gender" not in some._jdf.queryExecution().executedPlan().toString()


def test_code_fallbacks(spark):
    df = spark.createDataFrame([(16, 99, None, None), (72, 33, 1, 1), (None, None, 2, 0)],
                               "status int, channel_id int, order_type int, is_new int")
    got = df.select(decode_trade_status("status"), decode_channel("channel_id"), decode_order_type("order_type"),
                    decode_new_user("is_new")).collect()
    assert [tuple(r) for r in got] == [(None, "其他", "短租", "旧户"), ("交易取消（客户取消）", "小程序", "长租", "新户"),
                                       (None, "其他", "短租", "旧户")]


def test_normal_forms(spark):
    df = spark.createDataFrame([("+86 138-0013-8000", " 11010519491231002x ", "北京市 朝阳区　１２３号 "),
                                ("", "", "  "), (None, None, None)], "p string, c string, a string")
    got = df.select(phone_norm("p"), id_card_norm("c"), address_norm("a")).collect()
    assert [tuple(r) for r in got] == [("13800138000", "11010519491231002X", "北京市朝阳区123号"), (None, None, None),
                                       (None, None, None)]
