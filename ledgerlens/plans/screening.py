"""Whether a third-party risk profile is about the customer it was fetched for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import id_card_norm, phone_norm
from ledgerlens.functions.profile_json import is_strict_object, with_profile_fields
from ledgerlens.plans.analytics import person_accounts
from ledgerlens.plans.facts import latest_risk_profile
from ledgerlens.sources.tables import Sources


def _name_norm(name: str) -> Column:
    bare = F.regexp_replace(name, r"(?U)\s+", "")
    return F.when(bare != "", bare)


def _same_but_masked(a: Column, b: Column) -> Column:
    """Equal texts, where an asterisk on either side stands for exactly one character."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y) | (x == "*") | (y == "*"))
    return (F.length(a) == F.length(b)) & F.forall(same, lambda hit: hit)


def profile_identity_check(src: Sources) -> DataFrame:
    """Compare each person's latest valid profile with the registered data of all their accounts.

    ``match`` when the profile's value equals a registered one, ``mismatch`` when it equals none,
    ``unknown`` when either side has no value.
    """
    latest = latest_risk_profile(src).where(is_strict_object("content"))
    profiles = with_profile_fields(latest, "content", ["uid"]).select(
        F.col("uid").alias("risk_user_id"), _name_norm("user_name").alias("name_given"),
        phone_norm("user_phone").alias("phone_given"), id_card_norm("user_idcard").alias("id_given"))
    registered = (person_accounts(src).join(src.user_details, F.col("user_id") == F.col("id_user"))
                  .select("risk_user_id", _name_norm("name").alias("name"), phone_norm("regphone").alias("regphone"),
                          phone_norm("sendphone").alias("sendphone"), id_card_norm("identi_card").alias("id_card")).distinct())

    def check(given: str, equal: Column) -> Column:
        # Null comparisons are those with no value on one side.
        best = F.max(equal)
        return F.when(best, "match").when(~best, "mismatch").otherwise("unknown").alias(given.replace("given", "check"))

    phone = F.greatest(F.col("phone_given") == F.col("regphone"), F.col("phone_given") == F.col("sendphone"))
    return (profiles.join(registered, "risk_user_id", "left").groupBy("risk_user_id")
            .agg(check("name_given", _same_but_masked(F.col("name_given"), F.col("name"))), check("phone_given", phone),
                 check("id_given", _same_but_masked(F.col("id_given"), F.col("id_card")))))
