"""Best-fit packing of documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.ordering import longs, with_total_before
from casegrid.llm.tokens import document_ids, in_chunks
from casegrid.sources.workspace import checkpointed

CAPACITY = 1024
PLAN = "length int, first long, last long, first_bin long, per_bin int, used int"


class OpenRooms:
    """Segment tree over remaining capacities: is there an open bin with so much room?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node := node // 2:
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that some bin has."""
        node = need + self.leaves
        while not self.open[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Pieces of one length are alike, so whole runs of them are placed at once,
    as if each took the tightest open bin in turn. Returns rows (length,
    first, last, first_bin, per_bin, used): the pieces ranked first to last - 1
    of that length fill bins from first_bin on, per_bin to a bin, behind the
    ``used`` tokens already there. The size of the plan depends on the
    capacity, not on the number of pieces.
    """
    plan, rooms, bins, opened = [], OpenRooms(capacity), defaultdict(list), 0

    def put(room: int, first: int, count: int) -> None:
        if count and room:
            bins[room].append((first, count))
            rooms.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = bins[room].pop()
                rooms.mark(room, bool(bins[room]))
            per = room // length
            full = min(count, left // per)
            if full:
                plan.append((length, rank, rank + full * per, first, per, capacity - room))
                put(room - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if full < count and left:
                plan.append((length, rank, rank + left, first + full, left, capacity - room))
                put(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            put(room, first + full, count - full)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with columns doc_id, piece, length.

    Lengths lie between 1 and the capacity. Only the number of pieces of each
    length reaches the driver. ``pieces`` is read several times, so hand in a
    written table.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    shorter = [0] * (capacity + 1)
    for length in range(1, capacity + 1):
        shorter[length] = shorter[length - 1] + counts.get(length - 1, 0)
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 16)
    keyed = pieces.withColumn("__key", F.shiftleft(F.col("length").cast("long"), 48).bitwiseOR(spread))
    ranked = (with_total_before(keyed.withColumn("__one", F.lit(1)), "__key", "__one", "__rank")
              .withColumn("__rank", F.col("__rank") - F.get(longs(shorter), F.col("length"))))
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity), PLAN)
    p = F.broadcast(plan.select(F.col("length").alias("__length"), *[c for c in plan.columns if c != "length"]))
    at = F.col("__rank") - F.col("first")
    return (ranked.join(p, (F.col("length") == p["__length"]) & F.col("__rank").between(F.col("first"), F.col("last") - 1))
            .select(*pieces.columns, (F.col("first_bin") + F.floor(at / F.col("per_bin"))).alias("sequence_id"),
                    (F.col("used") + at % F.col("per_bin") * F.col("length")).alias("offset")))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's pieces.

    A document is its token ids and the end id. One longer than the capacity
    is cut so that every piece but the first is full. NULL texts are empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_chunks(batches):
            out = []
            for doc_id, ids in zip(rows["doc_id"], document_ids(rows["text"].tolist(), tokenizer_dir)):
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                out += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes()))
                        for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and place in it."""
    return pack(checkpointed(token_pieces(docs, capacity, tokenizer_dir)), capacity)


def packing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
