"""Flattening of the third-party JSON risk profile into 55 text fields.

A profile is a JSON object with five top-level fields and five groups of leaves.  It is parsed
in two stages with ``from_json``: the top level into strings, then each group's text into its
leaves.  That reads a group stored either as an object or as a JSON *string* holding the object.
Leaves come out as text: strings as is, numbers in shortest form, ``true``/``false``, arrays and
objects as compact JSON.  Only strict JSON is accepted; anything else gives NULL fields.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level fields, each with the label the report shows.
TOP_FIELDS = (
    ("user_name", "名称"),
    ("user_phone", "手机号"),
    ("user_idcard", "身份证号"),
    ("binding_idcards", "绑定其他身份证信息"),
    ("binding_phones", "绑定其他手机号信息"),
)

# Groups of leaves in report order, each leaf with the label the report shows (the report's
# labels are kept exactly, including its wording of the "recent N days" search counts).
GROUPS = (
    ("user_basic", (
        ("age", "年龄"),
        ("gender", "性别"),
        ("birthday", "生日"),
        ("idcard_validate", "是否有效身份证"),
        ("idcard_province", "身份证省份"),
        ("idcard_city", "身份证城市"),
        ("idcard_region", "身份证地区"),
        ("record_idcard_days", "身份证记录天数"),
        ("last_appear_idcard", "身份证最近出现时间"),
        ("used_idcards_cnt", "身份证关联数量"),
        ("phone_operator", "手机运营商"),
        ("phone_province", "手机归属地省份"),
        ("phone_city", "手机归属地城市"),
        ("record_phone_days", "手机号出现时间"),
        ("last_appear_phone", "手机号最近出现时间"),
        ("used_phones_cnt", "手机号关联数量"),
    )),
    ("risk_social_network", (
        ("sn_score", "葫芦分"),
        ("sn_order1_contacts_cnt", "直接联系人"),
        ("sn_order1_blacklist_contacts_cnt", "直接联系人在黑名单中数量"),
        ("sn_order2_blacklist_routers_cnt", "间接联系人在黑名单中数量"),
        ("sn_order2_blacklist_contacts_cnt", "认识间接黑人的直接联系人个数"),
        ("sn_order2_blacklist_routers_pct", "认识间接黑人的直接联系人比例"),
    )),
    ("risk_blacklist", (
        ("idcard_in_blacklist", "身份证是否命中黑名单"),
        ("phone_in_blacklist", "手机号是否命中黑名单"),
        ("in_p2p_blacklist", "是否命中P2P黑名单"),
        ("in_court_blacklist", "是否命中法院黑名单"),
        ("in_bank_blacklist", "是否命中银行黑名单"),
        ("last_appear_idcard_in_blacklist", "最近身份证出现在黑名单内时间"),
        ("last_appear_phone_in_blacklist", "最近手机号出现在黑名单内时间"),
    )),
    ("history_org", (
        ("online_cash_loan_cnt", "线上现金贷出现次数"),
        ("offline_cash_loan_cnt", "线下现金贷出现次数"),
        ("online_installment_cnt", "线上分期消费出现次数"),
        ("offline_installment_cnt", "线下分期消费出现次数"),
        ("payday_loan_cnt", "小额贷款出现次数"),
        ("credit_card_repayment_cnt", "信用卡代还出现次数"),
        ("others_cnt", "其他次数"),
    )),
    ("history_search", (
        ("search_cnt", "历史查询次数"),
        ("search_cnt_recent_7_days", "最近7填查询次数"),
        ("search_cnt_recent_14_days", "最近14填查询次数"),
        ("search_cnt_recent_30_days", "最近30填查询次数"),
        ("search_cnt_recent_60_days", "最近60填查询次数"),
        ("search_cnt_recent_90_days", "最近90填查询次数"),
        ("search_cnt_recent_180_days", "最近180填查询次数"),
        ("org_cnt", "历史机构查询数量"),
        ("org_cnt_recent_7_days", "最近7天机构查询数量"),
        ("org_cnt_recent_14_days", "最近14天机构查询数量"),
        ("org_cnt_recent_30_days", "最近30天机构查询数量"),
        ("org_cnt_recent_60_days", "最近60天机构查询数量"),
        ("org_cnt_recent_90_days", "最近90天机构查询数量"),
        ("org_cnt_recent_180_days", "最近180天机构查询数量"),
    )),
)

FIELD_NAMES: tuple[str, ...] = tuple(n for n, _ in TOP_FIELDS) + tuple(
    leaf for _, leaves in GROUPS for leaf, _ in leaves)
FIELD_LABELS: dict[str, str] = dict(TOP_FIELDS) | {leaf: label for _, leaves in GROUPS for leaf, label in leaves}

# Strict JSON only: no single quotes, no NaN/Infinity, no leading zeros, no unquoted names.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

_CORRUPT = "_corrupt"


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField(_CORRUPT, T.StringType())])


def _parse(text: Column, names) -> Column:
    opts = dict(STRICT_JSON, columnNameOfCorruptRecord=_CORRUPT)
    return F.from_json(text, _strings(names), opts)


def _is_object_text(text: Column) -> Column:
    # from_json reads the first JSON value and ignores what follows it.  As the first element of a
    # list that ends in a mark of the text's own, a complete object leaves exactly two elements.
    mark = F.md5(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return text.rlike(r"^\s*\{") & (F.size(listed) == 2) & F.coalesce(F.get(listed, F.lit(1)) == mark, F.lit(False))


def strict_object(text: Column) -> Column:
    """The top-level parse of a JSON object text, NULL when it is not a strict JSON object."""
    top = _parse(text, [n for n, _ in TOP_FIELDS] + [g for g, _ in GROUPS])
    ok = text.isNotNull() & _is_object_text(text) & top.isNotNull() & top[_CORRUPT].isNull()
    return F.when(ok, top)


def is_strict_object(content) -> Column:
    """True when the text is one complete strict JSON object; false otherwise (NULL included)."""
    text = F.col(content) if isinstance(content, str) else content
    return F.coalesce(strict_object(text).isNotNull(), F.lit(False))


def with_profile_fields(df: DataFrame, content: str = "content", keep: list[str] | None = None,
                        fields: Collection[str] = FIELD_NAMES) -> DataFrame:
    """``df``'s ``keep`` columns followed by the leaf columns parsed from ``content``: all 55, or those in ``fields``.

    Only groups with a wanted leaf are parsed.

    Each JSON text is parsed exactly once: the top level into one struct column, then each group
    into its own struct column, and only then are the leaves projected.  Keeping the parses in
    separate projections stops the optimizer from inlining a parse into each of the 55 leaf
    references.  The parsed parts then pass through a list of one element: a filter on a field would
    otherwise be moved below the projections, with copies of all parses before it.
    """
    keep = list(df.columns if keep is None else keep)
    top = df.select(*keep, strict_object(F.col(content)).alias("_top"))
    whole = lambda text: F.when(_is_object_text(text), text)
    wanted = [(g, leaves) for g, leaves in GROUPS if any(leaf in fields for leaf, _ in leaves)]
    groups = [_parse(whole(F.col("_top")[g]), [leaf for leaf, _ in leaves]).alias(f"_g_{g}") for g, leaves in wanted]
    staged = top.select(*keep, *[F.col("_top")[n].alias(f"_t_{n}") for n, _ in TOP_FIELDS if n in fields], *groups)
    parts = [c for c in staged.columns if c not in keep]
    parsed = staged.select(*keep, F.explode(F.array(F.struct(*parts))).alias("_parsed"))
    leaves = [F.col("_parsed")[f"_t_{n}"].alias(n) for n, _ in TOP_FIELDS if n in fields]
    for group, names in wanted:
        g = F.col("_parsed")[f"_g_{group}"]
        leaves.extend(F.when(g[_CORRUPT].isNull(), g[leaf]).alias(leaf) for leaf, _ in names if leaf in fields)
    return parsed.select(*keep, *leaves)
