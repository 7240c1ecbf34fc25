"""SimHash near-duplicates: groups of documents whose fingerprints link up.

Fingerprints are cut into two-bit segments and stand for their vectors of
segment bit counts. The Manhattan distance of two vectors never exceeds the
Hamming distance, so close fingerprints lie in the same or a neighbouring
cell of a grid over some of the segments. Pairs that meet in a cell are
verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.simhash import hex16, majority_bits, shingle_hashes
from casegrid.operators.components import connected_components
from casegrid.sources.workspace import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 32
PAIRS_AT_ONCE = 2_000_000


def simhash64(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of a text; 0 where it is NULL or has no words."""
    return majority_bits(shingle_hashes(text, shingle_words))


def grid_cells(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(cell, own, fp): the cells in which a fingerprint meets close ones.

    The segments are dealt to ``max_bits // 2 + 1`` parts, so two close
    fingerprints differ by one count at most in some part. There, each
    fingerprint visits its own cell and those one count higher.
    """
    low, fp, beside = F.lit(0x5555555555555555), F.col("fp"), F.shiftrightunsigned("fp", 1)
    one = fp.bitwiseXOR(beside).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(fp.bitwiseAND(beside).bitwiseAND(low), 1))
    parts = max_bits // 2 + 1
    cells = []
    for part in range(parts):
        segments = range(SEGMENTS * part // parts, SEGMENTS * (part + 1) // parts)
        mask = sum(3 << 2 * s for s in segments)
        vector = counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        cells.append(F.struct(F.xxhash64(F.lit(part), vector).alias("cell"), F.lit(True).alias("own")))
        for s in segments:
            higher = F.shiftrightunsigned(vector, 2 * s).bitwiseAND(F.lit(3)) < 2
            step = 1 << 2 * s
            cells.append(F.when(higher, F.struct(F.xxhash64(F.lit(part), vector.bitwiseXOR(_raised(vector, s, step)))
                                                 .alias("cell"), F.lit(False).alias("own"))))
    return (fingerprints.select("fp", F.explode(F.array_compact(F.array(*cells))).alias("at"))
            .select("at.cell", "at.own", "fp"))


def _raised(vector: Column, segment: int, step: int) -> Column:
    """The bits that change when a segment's count of 0 or 1 goes up by one."""
    odd = F.shiftrightunsigned(vector, 2 * segment).bitwiseAND(F.lit(1)) == 1
    three = 3 * step
    return F.when(odd, F.lit(three - (1 << 64) if three >> 63 else three)).otherwise(F.lit(step)).cast("long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: each node to its group's least."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[u], label[v])
        new = label.copy()
        for end in (u, v, label[u], label[v]):
            np.minimum.at(new, end, least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def cell_links(cell: np.ndarray, own: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints that share a cell.

    Rows are sorted by cell, those at home in it first. Only a row at home is
    compared, with each row after it in the cell. Found links are thinned
    whenever many have gathered, so memory stays bounded.
    """
    ends = np.searchsorted(cell, cell, side="right")
    at = np.flatnonzero(own)
    a, b, held, step = [fp[:0]], [fp[:0]], 0, 1
    while len(at := at[at + step < ends[at]]):
        near = np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= max_bits
        a.append(fp[at[near]])
        b.append(fp[at[near] + step])
        held += int(near.sum())
        if held > PAIRS_AT_ONCE:
            x, y = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        step += 1
    return spanning_links(np.concatenate(a), np.concatenate(b))


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    Takes distinct values in column ``fp``. Each cell gives a spanning forest
    of its links rather than all pairs, so a large group of near copies makes
    about as many links as it has fingerprints.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[cut:]
            yield found(rows.iloc[:cut])
        if rest is not None:
            yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = cell_links(rows["cell"].to_numpy(), rows["own"].to_numpy(), rows["fp"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return (grid_cells(fingerprints, max_bits).repartition("cell")
            .sortWithinPartitions("cell", F.desc("own")).mapInPandas(link, "a long, b long"))


def with_component(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component``, equal for distinct values of ``fp`` that links connect."""
    groups = connected_components(near_links(fingerprints.select("fp"), max_bits))
    return (fingerprints.join(groups, fingerprints["fp"] == groups["node"], "left")
            .select(*fingerprints.columns, F.coalesce("component", "fp").alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every document.

    The component is the smallest doc_id reachable over links between
    fingerprints; NULL ids take no part in the minimum. Copies share one
    fingerprint, so they never multiply the links.
    """
    hashed = checkpointed(docs.select("doc_id", simhash64(F.col("text"), shingle_words).alias("fp")))
    joined = with_component(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return (hashed.join(joined.join(least, "component").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def keep_first_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one of smallest doc_id.

    NULL ids come last, and a hash of the text settles equal ids. Of rows equal
    in id and text any one stays.
    """
    text = F.xxhash64("text")
    hashed = checkpointed(docs.select("doc_id", text.alias("text"), simhash64(F.col("text"), shingle_words).alias("fp")))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text", F.col("count").alias("copies"))
    firsts = hashed.groupBy("fp", "doc_id", "text").count().groupBy("fp").agg(F.min(own).alias("first"))
    kept = (with_component(firsts, max_bits).groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("__id"), F.col("first.text").alias("__text"), "first.copies"))
    found = docs.join(kept.withColumnRenamed("copies", "__copies"),
                      F.col("doc_id").eqNullSafe(F.col("__id")) & (text == F.col("__text")))
    return (found.where("__copies = 1").unionByName(found.where("__copies > 1").dropDuplicates(["__id", "__text"]))
            .select(*docs.columns))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", hex16(F.col("fp")).alias("fingerprint"), "component_id")
