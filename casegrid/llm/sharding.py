"""Uniform shuffle into shards of exact size by a communication matrix.

How many rows each part sends to each shard is drawn first, with the law that
a shuffle of all rows would give. Then each part permutes its own rows and
deals them out by these counts, and each shard permutes what it has received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
SEED = 20240620


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good ones, for numbers of any size.

    Inverts the distribution over a range of fourteen standard deviations
    around its mean, outside of which less than a 10**-20th part of it lies.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    mean = drawn * good / max(total, 1)
    spread = 14 * (mean * bad / max(total, 1) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 40
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right").clip(0, len(k) - 1)])


def communication_matrix(sizes: list[int], shards: int, seed: int = SEED) -> list[list[int]]:
    """Rows that each part sends to each shard; shard sizes differ by one at most."""
    total = sum(sizes)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    rng, matrix = np.random.default_rng(seed), []
    for size in sizes:
        row, left, rest = [], size, sum(free)
        for s in range(shards):
            rest -= free[s]
            row.append(hypergeometric(rng, free[s], rest, left))
            left -= row[-1]
            free[s] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = SEED,
                        parts: int | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    ``keys`` tell rows apart and stand for their chance: the same table, seed
    and number of parts give the same shards. Rows of equal keys are dealt out
    like others. Columns of ``df`` named shard or slot are replaced. Per part,
    the driver sees one row count.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    def chance(n: int) -> Column:
        return F.xxhash64(F.lit(seed + n), *keys)

    parted = df.withColumn("__part", F.pmod(chance(0), F.lit(parts)).cast("int"))
    counts = dict(parted.groupBy("__part").count().collect())
    sizes = [counts.get(p, 0) for p in range(parts)]
    sent = [(p, np.cumsum(row).tolist()) for p, row in enumerate(communication_matrix(sizes, shards, seed))]
    matrix = df.sparkSession.createDataFrame(sent, "__part int, __ends array<long>")
    local = Window.partitionBy("__part").orderBy(chance(1), *keys)
    dealt = (parted.withColumn("__rank", F.row_number().over(local) - 1).join(matrix, "__part")
             .withColumn("__shard", F.size(F.filter("__ends", lambda end: end <= F.col("__rank"))))
             .withColumn("__chance", chance(2))
             .withColumn("__run", F.floor((F.col("__chance") / 2.0**64 + 0.5) * max(1, parts // shards)).cast("int")))
    runs = (dealt.groupBy("__shard", "__run").agg(F.count("*").alias("__rows")).withColumn(
        "__before", F.sum("__rows").over(Window.partitionBy("__shard").orderBy("__run")) - F.col("__rows"))
            .drop("__rows"))
    inside = Window.partitionBy("__shard", "__run").orderBy("__chance", *keys)
    return (dealt.withColumn("__rank", F.row_number().over(inside) - 1).join(runs, ["__shard", "__run"])
            .select(*[c for c in df.columns if c not in ("shard", "slot")], F.col("__shard").alias("shard"),
                    (F.col("__before") + F.col("__rank")).alias("slot")))


def shard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 24 shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law,
    shard, slot and grown_shard, which is NULL under this law. NULL texts have
    no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
