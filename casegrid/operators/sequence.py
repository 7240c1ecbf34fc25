"""Neighbouring rows within a group, safe for hot groups.

A plain ``lag``/``lead`` window partitioned by the group key sends every row
of a key to one task; a key holding a large share of the rows then stalls (or
spills) a single executor. So the keys are split in two:

* ordinary keys (the vast majority) take a plain window partitioned by key,
  one shuffle;
* hot keys - found first with a partially aggregated count, at most
  ``1/share`` of them, the NULL key included - are range-partitioned on
  ``(key, order...)``, which splits each hot key across several slices. The
  window runs per ``(key, slice)`` and the first (or last) row of each slice
  takes its neighbour from the edge row of the adjacent slice of the same
  key. The edge table has one row per ``(key, slice)``.

Range bounds are sampled each time a range exchange runs, so the sliced hot
rows are checkpointed once (to the session's shared checkpoint folder):
every consumer, and any recomputation after a lost executor, sees the same
slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.sources.workspace import shared_dir

_SLICE = "_slice"
# A key is hot when it holds at least this share of the rows.
HOT_SHARE = 0.01


def _hot_group_keys(df: DataFrame, key: str, share: float) -> tuple[list, bool]:
    """Hot key values (NULL reported separately), from one aggregate."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    hot = (counts.crossJoin(F.broadcast(total))
           .where(F.col("_n") >= F.lit(share) * F.col("_total")).select(key).collect())
    values = [r[key] for r in hot]
    return [v for v in values if v is not None], any(v is None for v in values)


def _mark_duplicates(frame: DataFrame, w, shift, order: list[str]) -> DataFrame:
    # Repeats of a position sit next to each other (range partitioning never
    # splits equal keys). Keep the copy whose neighbour is a different
    # position: the first copy when looking back, the last when looking
    # ahead; copies carry equal values.
    pos = F.struct(*[F.col(c) for c in order])
    return (frame.withColumn("_dup", shift(pos).over(w).eqNullSafe(pos))
            .where(~F.col("_dup")).drop("_dup"))


def neighbour_in_group(df: DataFrame, key: str, order: list[str], carry: list[str],
                       direction: str = "previous", prefix: str = "prev_",
                       num_slices: int | None = None,
                       drop_duplicate_positions: bool = False,
                       share: float = HOT_SHARE) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value in the previous
    (``direction='previous'``) or next (``'next'``) row of the same ``key``,
    ordered by ``order`` ascending with NULLs first, plus ``prefix +
    'is_none'`` (no such row). ``order`` should make rows unique within a
    key; ``drop_duplicate_positions`` removes rows that repeat ``(key,
    order...)`` (e.g. repeated deliveries) without another shuffle.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    shift = F.lag if direction == "previous" else F.lead
    hot, null_hot = _hot_group_keys(df, key, share)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    if null_hot:
        is_hot = is_hot | F.col(key).isNull()
    if not hot and not null_hot:
        return _plain(df, key, order, carry, shift, prefix, drop_duplicate_positions)
    ordinary = _plain(df.where(~F.coalesce(is_hot, F.lit(False))), key, order, carry, shift, prefix,
                      drop_duplicate_positions)
    sliced = _sliced(df.where(F.coalesce(is_hot, F.lit(False))), key, order, carry, shift, prefix,
                     num_slices, drop_duplicate_positions)
    return ordinary.unionByName(sliced)


def _plain(df: DataFrame, key: str, order: list[str], carry: list[str], shift, prefix: str,
           dedup: bool) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    frame = _mark_duplicates(df, w, shift, order) if dedup else df
    cols: list[Column] = [F.col(c) for c in df.columns]
    cols += [shift(F.col(c)).over(w).alias(prefix + c) for c in carry]
    cols.append(shift(F.lit(1)).over(w).isNull().alias(f"{prefix}is_none"))
    return frame.select(*cols)


def _sliced(df: DataFrame, key: str, order: list[str], carry: list[str], shift, prefix: str,
            num_slices: int | None, dedup: bool) -> DataFrame:
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).checkpoint(eager=True)
    sliced = ranged.withColumn(_SLICE, F.spark_partition_id())

    w = Window.partitionBy(key, _SLICE).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = sliced.withColumn("_edge", shift(F.lit(1)).over(w).isNull())
    if dedup:
        inner = _mark_duplicates(inner, w, shift, order)
    for c in carry:
        inner = inner.withColumn(f"_in_{c}", shift(F.col(c)).over(w))

    # One edge row per (key, slice): the last row for 'previous', the first
    # for 'next'; then the edge of the adjacent slice of the same key.
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_e_{c}") for c in carry])
    pick = F.max if shift is F.lag else F.min
    edges = sliced.groupBy(key, _SLICE).agg(pick(packed).alias("_e"))
    w_edges = Window.partitionBy(key).orderBy(_SLICE)
    edges = edges.select(F.col(key).alias("_ek"), F.col(_SLICE).alias("_es"),
                         shift(F.col("_e")).over(w_edges).alias("_adj"))

    # Only the edge row of each slice needs the adjacent slice, so only those
    # (at most one per key and slice) go through the join; the rest keep the
    # in-slice value. The NULL key is one group, so keys match NULL-safely.
    cond = inner[key].eqNullSafe(edges["_ek"]) & (inner[_SLICE] == edges["_es"])
    edge_rows = inner.where(F.col("_edge")).join(edges, cond, "left")
    inside = inner.where(~F.col("_edge"))

    def finish(frame: DataFrame, from_edge: bool) -> DataFrame:
        cols: list[Column] = [F.col(c) for c in df.columns]
        for c in carry:
            value = F.col("_adj").getField(f"_e_{c}") if from_edge else F.col(f"_in_{c}")
            cols.append(value.alias(prefix + c))
        first = F.col("_adj").isNull() if from_edge else F.lit(False)
        cols.append(first.alias(f"{prefix}is_none"))
        return frame.select(*cols)

    return finish(inside, False).unionByName(finish(edge_rows, True))
