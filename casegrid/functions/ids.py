"""Complaint id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrid.functions._cols import as_col

# Warehouse form of a complaint id starts with this prefix.
COMPLAINT_ID_PREFIX = "C-"


def ensure_prefix(c: Column | str, prefix: str = COMPLAINT_ID_PREFIX) -> Column:
    """Prepend ``prefix`` unless the value already starts with it.

    The test is case-sensitive and trims nothing: ``c-1`` becomes ``C-c-1``,
    ``''`` becomes ``C-`` and NULL stays NULL. Applying it twice changes nothing.
    """
    c = as_col(c)
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), c))
