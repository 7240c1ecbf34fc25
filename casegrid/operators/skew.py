"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends all rows of a key to one task. When the big side's
key distribution is unknown (a hotline account filing a large share of the
complaints, one complaint drawing many reply requests), the hot keys are
found first with a cheap partial-aggregated count, and only those keys are
salted: their rows on the big side are spread over ``salts`` sub-keys by a
hash of the row, and their single row on the other side is copied once per
sub-key. All other keys join unchanged. The salt is a hash, not a random
number, so a retried task routes every row exactly as before.

Adaptive execution's skew-join splitting covers the same case at run time
when it applies; salting makes the plan balanced by construction, including
for joins chained in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the big side's rows.
HOT_SHARE = 0.01
# Sub-keys per hot key.
SALTS = 32
_SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of ``df``'s non-NULL keys. At most
    1/share keys qualify, so the list is small by construction."""
    keyed = df.where(F.col(key).isNotNull()).select(key)
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    hot = counts.crossJoin(F.broadcast(total)).where(F.col("_n") >= F.lit(share) * F.col("_total"))
    return [r[key] for r in hot.select(key).collect()]


def hot_keys_by_column(df: DataFrame, columns: list[str], share: float = HOT_SHARE) -> dict[str, list]:
    """Hot keys of several columns of one table in one scan and one
    (partially aggregated) shuffle. Keys come back in their column's type."""
    return hot_keys_of({c: (df, c) for c in columns}, share)


def hot_keys_of(sources: dict[str, tuple[DataFrame, str]], share: float = HOT_SHARE) -> dict[str, list]:
    """Hot keys of several (table, column) pairs in a single Spark job: each
    row is unpivoted into (label, key) pairs and counted with map-side
    combining; shares are taken within each label."""
    out: dict[str, list] = {label: [] for label in sources}
    parts = []
    for label, (df, column) in sources.items():
        parts.append(df.select(F.lit(label).alias("_col"), F.col(column).cast("string").alias("_key")))
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    pairs = pairs.where(F.col("_key").isNotNull())
    counts = pairs.groupBy("_col", "_key").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("_col").agg(F.sum("_n").alias("_total"))
    hot = (counts.join(F.broadcast(totals), "_col")
           .where(F.col("_n") >= F.lit(share) * F.col("_total")).select("_col", "_key").collect())
    for r in hot:
        df, column = sources[r["_col"]]
        integral = dict(df.dtypes)[column] in ("bigint", "int", "smallint", "tinyint")
        out[r["_col"]].append(int(r["_key"]) if integral else r["_key"])
    return out


def salted_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                share: float = HOT_SHARE, salts: int = SALTS, hot: list | None = None) -> DataFrame:
    """``big.join(other, key, how)`` with hot keys of ``big`` salted.

    Meant for an ``other`` with one row (or a few) per key - a dimension or
    an aggregate - since its hot-key rows are copied ``salts`` times; the
    result equals the plain join for any input. ``how`` is one of inner,
    left, left_semi, left_anti, with ``big`` on the left. ``hot`` may name
    the hot keys (found once for several joins, or from a smaller table with
    the same distribution); salting only steers balance, so any list gives
    the same result.
    """
    if hot is None:
        hot = hot_keys(big, key, share)
    if not hot:
        return big.join(other, key, how)
    is_hot = F.col(key).isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    left = big.withColumn(_SALT, F.when(is_hot, spread).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    right = other.withColumn(_SALT, F.explode(copies))
    return left.join(right, [key, _SALT], how).drop(_SALT)
