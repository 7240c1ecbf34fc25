"""Telephone numbers as typed: keep only those starting with 0 or 8 and store
them as 64-bit integers (leading zeros are lost)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrid.functions._cols import as_col

PHONE_PREFIXES = ("0", "8")
KEPT, NO_PREFIX, INVALID = "kept", "no_prefix", "invalid"


def phone_has_prefix(c: Column | str) -> Column:
    """True when the text starts with '0' or '8'; False for NULL."""
    c = as_col(c)
    cond = c.startswith(PHONE_PREFIXES[0])
    for p in PHONE_PREFIXES[1:]:
        cond = cond | c.startswith(p)
    return F.coalesce(cond, F.lit(False))


def _digits_only(c: Column) -> Column:
    return F.coalesce(c.rlike("^[0-9]+\\z"), F.lit(False))


def phone_is_integer(c: Column | str) -> Column:
    """True when the text is only ASCII digits and fits a signed 64-bit integer.

    Spark's cast trims spaces, so the digit test comes first.
    """
    c = as_col(c)
    return _digits_only(c) & c.try_cast("bigint").isNotNull()


def phone_outcome(c: Column | str) -> Column:
    """'no_prefix', 'invalid' or 'kept'."""
    c = as_col(c)
    return (F.when(~phone_has_prefix(c), F.lit(NO_PREFIX))
            .when(~phone_is_integer(c), F.lit(INVALID))
            .otherwise(F.lit(KEPT)))


def phone_invalid_reason(c: Column | str) -> Column:
    """For an invalid phone: 'not_digits' or 'too_large'."""
    c = as_col(c)
    return F.when(~_digits_only(c), F.lit("not_digits")).otherwise(F.lit("too_large"))


def phone_value(c: Column | str) -> Column:
    """Integer value of a kept phone, NULL otherwise."""
    c = as_col(c)
    return F.when(phone_has_prefix(c) & phone_is_integer(c), c.try_cast("bigint"))
