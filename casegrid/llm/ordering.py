"""Whole-table order without a single-task sort: running totals and next rows.

Rows are dealt into ranges of an integer key whose bounds are quantiles of
the data, each range is ordered by itself, and only one figure per range goes
through the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -2**63
RANGE = "__range"
SORT = "__sort"


def longs(values) -> Column:
    """An array literal of 64-bit integers."""
    return F.from_json(F.lit("[" + ",".join(map(str, values)) + "]"), "array<bigint>")


def by_ranges(df: DataFrame, key: str) -> DataFrame:
    """Add the sort key (NULL first) and the number of its range.

    There are as many ranges as shuffle partitions.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(key, steps or [0.5], 20 * ranges)).first()[0] or []
    keyed = df.withColumn(SORT, F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)))
    return keyed.withColumn(RANGE, F.size(F.filter(longs(sorted(set(bounds))), lambda x: x <= F.col(SORT))))


def with_total_before(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in
    ascending order of ``key`` (NULL first; equal keys in order of value).

    Reads ``df`` three times, so hand it a written table.
    """
    dealt = by_ranges(df, key)
    sums = dict(dealt.groupBy(RANGE).agg(F.sum(value)).collect())
    ranges = max(sums, default=0) + 1
    starts = list(accumulate((sums.get(i) or 0 for i in range(ranges)), initial=0))
    w = Window.partitionBy(RANGE).orderBy(SORT, value)
    inside = F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dealt.withColumn(name, F.get(longs(starts), F.col(RANGE)) + inside).drop(SORT, RANGE)


def with_next(df: DataFrame, key: str, ties: list[str | Column], columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in ascending order of ``key``.

    ``columns`` maps a column to the name its value in the next row gets. The
    last row is followed by the first. Rows of equal key are ordered by
    ``ties``. The first row of each range is also sent to the range before it.
    """
    dealt = by_ranges(df, key)
    firsts = sorted(dealt.select(RANGE, SORT).groupBy(RANGE).agg(F.min(SORT)).collect())
    ranges = [r for r, _ in firsts]
    hosts = dict(zip(ranges, ranges[-1:] + ranges[:-1]))
    size = max(ranges, default=0) + 1
    first = longs([dict(firsts).get(i, LOWEST) for i in range(size)])
    host = longs([hosts.get(i, 0) for i in range(size)])
    own = F.struct(F.col(RANGE).cast("long").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(host, F.col(RANGE)).alias("at"), F.lit(True).alias("guest"))
    placed = dealt.withColumn("__place", F.explode(
        F.when(F.col(SORT) == F.get(first, F.col(RANGE)), F.array(own, guest)).otherwise(F.array(own))))
    w = Window.partitionBy("__place.at").orderBy("__place.guest", SORT, *ties)
    for column, name in columns.items():
        placed = placed.withColumn(name, F.lead(column).over(w))
    return placed.where("not __place.guest").drop("__place", SORT, RANGE)
