"""Normal forms used to match phones, national IDs, addresses, devices and provinces."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(value) -> Column:
    """Surrounding white space (any Unicode space, tab or line break) removed."""
    return F.regexp_replace(_col(value), r"(?U)^\s+|\s+$", "")


def phone_norm(phone) -> Column:
    """Digits only; a 13-digit result starting with the country code 86 loses it; empty is NULL."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    local = F.when((F.length(digits) == 13) & digits.startswith("86"), F.substring(digits, 3, 11)).otherwise(digits)
    return F.when(local != "", local)


def id_card_norm(id_card) -> Column:
    """Surrounding white space removed and letters upper-cased; NULL or empty is NULL."""
    t = F.upper(strip_ws(id_card))
    return F.when(t != "", t)


def trimmed_text(value) -> Column:
    """Surrounding white space removed; NULL or empty is NULL."""
    t = strip_ws(value)
    return F.when(t != "", t)


def _nfkc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


_NFKC = None


def _nfkc(c: Column) -> Column:
    global _NFKC
    if _NFKC is None:
        _NFKC = F.pandas_udf(_nfkc_batch, "string")
    return _NFKC(c)


def address_norm(address) -> Column:
    """Unicode NFKC (full-width digits become ASCII), then every white-space character removed.

    Spark has no built-in Unicode normalisation, so the NFKC step runs as an Arrow-batched
    pandas function; the rest stays in built-in expressions.
    """
    t = F.regexp_replace(_nfkc(_col(address)), r"(?U)\s+", "")
    return F.when(t != "", t)
