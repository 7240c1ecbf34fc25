"""Benchmark decontamination: test items that occur in documents, edits allowed.

An item with an error budget of k is cut into k + 1 pieces. At most k edits
leave one piece untouched, so an exact search for all pieces finds every place
where the item may stand. Myers' bit-parallel edit distance then verifies it.
The budget grows with the item, so short ones must occur as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.sources.workspace import checkpointed

ERROR_RATE = 0.06
BLOCK_CHARS = 20_000_000
HITS = "array<struct<item_id: bigint, errors: int, start: bigint>>"
OTHER = re.compile(r"[\W_]+")
# Scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9d"
                      "\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """The text's words in lower case, with one space before, between and after them.

    Words are letters and digits. A character of a script without spaces is one.
    """
    lowered = (text or "").lower()
    if not lowered.isascii():
        lowered = UNSPACED.sub(r" \g<0> ", lowered)
    return f" {OTHER.sub(' ', lowered).strip()} "


def character_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its places in the item."""
    masks: dict[str, int] = {}
    for at, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << at
    return masks


def edit_distance_within(item: str, text: str, masks: dict[str, int]) -> tuple[int, int]:
    """The least edit distance of the item to any part of the text, and that part's end."""
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, errors, best = full, 0, len(item), (len(item), 0)
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        vertical = match | down
        level = (((match & up) + up) ^ up) | match
        plus, minus = down | ~(level | up) & full, up & level
        errors += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(vertical | plus) & full, plus & vertical
        if errors < best[0]:
            best = errors, end
    return best


class ItemFinder:
    """Finds test items in texts, with up to ``error_rate`` edits a letter.

    Items and texts are compared as whole words: a match that begins or ends
    inside a word pays for it with an edit.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if not (text := plain(text)).strip():
                continue
            budget = int((len(text) - text.count(" ")) * error_rate)
            edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                places.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, budget, character_masks(text)))
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, errors, start among the text's plain words) of the best place of each item."""
        text, best, tried = plain(text), {}, set()
        for end, (length, where) in self.pieces.iter(text) if self.items else ():
            for number, offset in where:
                _, item, budget, masks = self.items[number]
                start = end + 1 - length - offset
                if (number, start) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                if start >= 0 and text.startswith(item, start):
                    best[number] = 0, start
                    continue
                low = max(0, start - budget)
                part = text[low:start + len(item) + budget]
                errors, stop = edit_distance_within(item, part, masks)
                if errors <= budget and errors < best.get(number, (budget + 1,))[0]:
                    # Read backwards from its end, the match stops where it starts.
                    _, size = edit_distance_within(item[::-1], part[:stop][::-1], character_masks(item[::-1]))
                    best[number] = errors, low + stop - size
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def benchmark_hits(text: Column, items: list[tuple[int, str]], error_rate: float = ERROR_RATE) -> Column:
    """The items that occur in a text, as an array of (item_id, errors, start)."""
    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items, error_rate)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "errors", "start"), h)) for h in finder.find(t)] for t in texts])

    return hits(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of bounded text, one in memory at a time."""
    block, held = [], 0
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((item_id, text))
        held += len(text)
        if held > BLOCK_CHARS:
            yield block
            block, held = [], 0
    yield block


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, column: str = "hits",
                        error_rate: float = ERROR_RATE) -> DataFrame:
    """Add the array of benchmark items found in ``text``.

    It is empty for NULL texts and without items, and replaces a column of that
    name. A benchmark of many blocks takes a pass for each.
    """
    for number, block in enumerate(item_blocks(benchmark)):
        found = benchmark_hits(F.col("text"), block, error_rate)
        docs = (checkpointed(docs).withColumn(column, F.concat(column, found)) if number
                else docs.withColumn(column, found))
    return docs


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs."""
    return with_benchmark_hits(docs, benchmark, "__hits").where(F.size("__hits") == 0).drop("__hits")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, item_id, errors and start of every benchmark item found in a document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return (with_benchmark_hits(docs, benchmark).select("doc_id", F.explode("hits").alias("hit"))
            .select("doc_id", "hit.item_id", "hit.errors", "hit.start"))
