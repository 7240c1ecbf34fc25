"""Status and type labels. Sources spell them in varying case, so labels are
matched ignoring case only (outer spaces still prevent a match)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrid.functions._cols import as_col

# Canonical processing-step statuses, in workflow order:
# filed, verified, in progress, resolved, rejected.
STATUS_LABELS = ["Pending", "Verifikasi", "On Progress", "Selesai", "Ditolak"]
# Canonical complaint visibility types.
TYPE_LABELS = ["public", "private"]
# Statuses that close a complaint: resolved and rejected.
CLOSING_STATUSES = ["Selesai", "Ditolak"]
VERIFIED_STATUS = "Verifikasi"
IN_PROGRESS_STATUS = "On Progress"
RESOLVED_STATUS = "Selesai"
REJECTED_STATUS = "Ditolak"


def label_is(c: Column | str, label: str) -> Column:
    """True when the value equals ``label`` ignoring case; NULL for NULL input."""
    return F.lower(as_col(c)) == F.lit(label.lower())


def label_in(c: Column | str, labels: list[str]) -> Column:
    """True when the value equals one of ``labels`` ignoring case."""
    return F.lower(as_col(c)).isin([lab.lower() for lab in labels])


def canonical_label(c: Column | str, labels: list[str]) -> Column:
    """The canonical spelling a raw label matches ignoring case, else NULL."""
    c = as_col(c)
    expr = None
    for lab in labels:
        cond = F.lower(c) == F.lit(lab.lower())
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr
