"""Token-id files: Simple-8b words in pages of documents, in doc_id order.

A page holds the ids of consecutive documents. Its ids are cut into blocks of
256 that decode independently. Each 64-bit word starts with a selector that
says how many ids of how many bits it packs; ids of more than 60 bits stand in
a list of escapes. Pages are rows of a Parquet table, so tasks that fail or
run twice leave no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from casegrid.llm.ordering import with_total_before
from casegrid.llm.tokens import document_ids, in_chunks
from casegrid.sources.workspace import checkpointed, new_run_dir

# How many ids a word packs, and the bits of each, by selector; 15 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
TAKEN = np.append(COUNTS, [0, 1])
BLOCK = 256
PAGE = "first_id long, doc_ids array<long>, sizes array<long>, ids binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """The ids as one page: header, block offsets, escapes, words.

    The best selector is found for every place at once. Then all blocks
    advance together, one word each at a time.
    """
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint64)
    padded[: len(ids)] = ids
    limits = (np.uint64(1) << BITS.astype(np.uint64)) - np.uint64(1)
    width = np.searchsorted(limits, padded).astype(np.uint8)
    escapes = padded[width == len(BITS)]
    padded[width == len(BITS)] = np.arange(len(escapes), dtype=np.uint64)
    selectors, widest, seen = np.full(blocks * BLOCK, ESCAPE, np.uint8), width, 1
    for s in reversed(range(len(COUNTS))):
        more = COUNTS[s] - seen
        widest, seen = np.maximum(widest[: len(widest) - more], widest[more:]), COUNTS[s]
        np.putmask(selectors, widest[: len(selectors)] <= s, s)
    at = np.arange(blocks) * BLOCK
    ends, places = np.minimum(at + BLOCK, len(ids)), [at]
    while len(at):
        at = at + TAKEN[selectors[at]]
        at, ends = at[at < ends], ends[at < ends]
        places.append(at)
    places = np.sort(np.concatenate(places))
    offsets = np.searchsorted(places, np.arange(blocks) * BLOCK)
    selector = selectors[places]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.flatnonzero(np.bincount(selector)):
        chosen = np.flatnonzero(selector == s)
        for j in range(TAKEN[s]):
            words[chosen] |= padded[places[chosen] + j] << np.uint64(j * BITS[s] if j else 0)
    header = np.array([len(ids), blocks, len(escapes)])
    return b"".join(x.astype("<u8").tobytes() for x in (header, offsets, escapes, words))


def decode_ids(page: bytes) -> np.ndarray:
    """The ids of a page, all blocks at once."""
    data = np.frombuffer(page, "<u8")
    size, blocks, held = (int(x) for x in data[:3])
    offsets, escapes, words = np.split(data[3:], [blocks, blocks + held])
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = np.where(selector == ESCAPE, 1, COUNTS[selector % len(COUNTS)])
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(blocks), np.diff(np.append(offsets, len(words)).astype(np.int64)))
    start = before - before[offsets.astype(np.int64)][block] + block * BLOCK
    out = np.zeros(blocks * BLOCK, np.uint64)
    for s in np.flatnonzero(np.bincount(selector)):
        chosen = selector == s
        n, bits = (1, 60) if s == ESCAPE else (COUNTS[s], BITS[s])
        places = start[chosen][:, None] + np.arange(n)
        values = words[chosen][:, None] >> (np.arange(n) * bits).astype(np.uint64) & np.uint64((1 << int(bits)) - 1)
        inside = places < (block[chosen][:, None] + 1) * BLOCK
        out[places[inside]] = (escapes[values] if s == ESCAPE else values)[inside]
    return out[:size]


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write the ids of all documents, in ascending doc_id order, to ``path``.

    NULL texts count as empty; each document ends with the end id.
    """
    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_chunks(batches):
            ids = document_ids(rows["text"].tolist(), tokenizer_dir)
            yield pd.DataFrame({"first_id": rows["doc_id"].astype("Int64").iloc[:1].array,
                                "doc_ids": [rows["doc_id"].astype("Int64").tolist()],
                                "sizes": [[len(x) for x in ids]], "ids": [encode_ids(np.concatenate(ids))]})

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(pages, PAGE).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32) of every document in the files."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids, sizes, page in zip(batch["doc_ids"], batch["sizes"], batch["ids"]):
                ids = np.split(decode_ids(page).astype("<u4"), np.cumsum(sizes)[:-1])
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64") if len(doc_ids) else [],
                                    "n_tokens": sizes, "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids]})

    return (spark.read.schema(PAGE).parquet(path).select("doc_ids", "sizes", "ids")
            .mapInPandas(digests, "doc_id long, n_tokens long, ids_crc32 long"))


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report on each.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32.
    """
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    read = checkpointed(read_token_files(spark, path))
    return (with_total_before(read, "doc_id", "n_tokens", "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
