"""Alignment of two tokenizers' ids, and how often they go together.

Where tokens of both end at the same byte, a group of each is closed. A long
text is cut into ranges that tasks read by themselves. Each range gives a
fragment: tokens up to its first common end, whose group began earlier, then
closed groups, then tokens that wait for the next range. Fragments join
associatively, so a tree of joins puts the longest text together.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.held import held
from casegrid.llm.tokens import VOCABULARY, WordEncoder, vocabulary_path
from casegrid.sources.workspace import new_run_dir

PIECES = "piece_bpe_32k.model"
RANGE_CHARS = 50_000
CHARS_AT_ONCE = 250_000
CACHED_WORDS = 150_000
JOINED_AT_ONCE = 16
ROWS_AT_ONCE = 500
# A row here holds up to JOINED_AT_ONCE fragments.
JOINED_ROWS_AT_ONCE = 50
SPACE = "▁"
# More than either vocabulary has.
MOST_IDS = 1 << 16
# The byte-level tokenizer starts anew at a single space between other characters.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
RANGES = "array<struct<a: string, b: string, a_start: bigint, b_start: bigint>>"
COUNTED = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"


class Tokens(NamedTuple):
    """Ids of both tokenizers, and the byte of the text at which each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))

    def part(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


class Groups(NamedTuple):
    """Closed groups: their ids as text, the last id of each in both, and token counts."""

    text: str = ""
    a_last: np.ndarray = np.zeros(0, np.uint32)
    b_last: np.ndarray = np.zeros(0, np.uint32)
    n_a: int = 0
    n_b: int = 0

    def __add__(self, other: Groups) -> Groups:
        return Groups(";".join(filter(None, (self.text, other.text))), np.concatenate([self.a_last, other.a_last]),
                      np.concatenate([self.b_last, other.b_last]), self.n_a + other.n_a, self.n_b + other.n_b)


class Fragment(NamedTuple):
    """What is known of a range: ``tail`` is None if no common end lies in it, and all is in ``head``."""

    head: Tokens
    closed: Groups
    tail: Tokens | None


@lru_cache(maxsize=3)
def spelled(sign: str) -> np.ndarray:
    """Each id in decimal digits with a sign behind it."""
    return np.array([f"{i}{sign}" for i in range(MOST_IDS)], object)


def groups_of(tokens: Tokens, a_stops: np.ndarray, b_stops: np.ndarray) -> Groups:
    """The groups that end behind these token counts of each tokenizer; the last stops end the tokens."""
    if not len(a_stops):
        return Groups()
    stops, ids = (a_stops, b_stops), (tokens.a, tokens.b)
    # Groups alternate: the first ids of a, the first of b, the second of a, and so on.
    turn = np.concatenate([2 * np.repeat(np.arange(len(s)), np.diff(s, prepend=0)) + side for side, s in enumerate(stops)])
    names = spelled(",")[np.concatenate(ids)]
    names[a_stops - 1] = spelled("|")[tokens.a[a_stops - 1]]
    names[len(tokens.a) + b_stops - 1] = spelled(";")[tokens.b[b_stops - 1]]
    text = "".join(names[np.argsort(turn, kind="stable")].tolist())[:-1]
    return Groups(text, tokens.a[a_stops - 1], tokens.b[b_stops - 1], len(tokens.a), len(tokens.b))


def fragment(tokens: Tokens) -> Fragment:
    """The tokens of one range, divided at its first and last common end."""
    _, a, b = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True, return_indices=True)
    if not len(a):
        return Fragment(tokens, Groups(), None)
    first, last = (a[0] + 1, b[0] + 1), (a[-1] + 1, b[-1] + 1)
    inner = tokens.part(slice(first[0], last[0]), slice(first[1], last[1]))
    return Fragment(tokens.part(slice(first[0]), slice(first[1])), groups_of(inner, a[1:] - a[0], b[1:] - b[0]),
                    tokens.part(slice(last[0], None), slice(last[1], None)))


def one_group(tokens: Tokens) -> Groups:
    return groups_of(tokens, np.array([len(tokens.a)]), np.array([len(tokens.b)]))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two ranges, the left one first. Ends may meet over their border."""
    middle = fragment((left.head if left.tail is None else left.tail) + right.head)
    if middle.tail is None:
        return middle if left.tail is None else Fragment(left.head, left.closed, middle.head)
    tail = middle.tail if right.tail is None else right.tail
    if left.tail is None:
        return Fragment(middle.head, middle.closed + right.closed, tail)
    return Fragment(left.head, left.closed + one_group(middle.head) + middle.closed + right.closed, tail)


class TokenPair:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        self.words = WordEncoder(byte_path, special_as_text=True, cached_words=CACHED_WORDS)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # The byte-level alphabet shows other bytes as characters from 256 on.
        shown_as = {chr(b): b for b in shown}
        shown_as |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = self.words.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(shown_as.__getitem__, token)) if set(token) <= shown_as.keys() else token.encode()
        names = list(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.inside = {name[i:i + 2] for name in names for i in range(len(name) - 1)}

    def ranges(self, text: str | None) -> list[dict]:
        """The text, behind a space, in ranges that each tokenizer reads as it would the whole.

        Each has cuts of its own: the first one where a word starts, the second
        one between two characters that no token holds side by side. ``b`` is
        None where both texts are the same. NULL and empty texts have no range.
        """
        if not text:
            return []
        text, cuts, at = " " + text, ([0], [0]), RANGE_CHARS
        while at < len(text):
            word = WORD_START.search(text, max(at, cuts[0][-1] + 1))
            between = max(at, cuts[1][-1] + 1)
            while between < len(text) and text[between - 1:between + 1].replace(" ", SPACE) in self.inside:
                between += 1
            for own, cut in zip(cuts, (word.start() if word else len(text), min(between, len(text)))):
                own.append(cut)
            at += RANGE_CHARS
        parts = [[text[i:j] for i, j in zip(own, [*own[1:], len(text)])] for own in cuts]
        starts = [np.cumsum([0, *(len(p.encode()) for p in own[:-1])]).tolist() for own in parts]
        return [{"a": a, "b": None if a == b and i == j else b, "a_start": i, "b_start": j}
                for a, b, i, j in zip(*parts, *starts)]

    def tokens(self, a_texts: list[str], b_texts: list[str], a_starts: list[int], b_starts: list[int]) -> Iterator[Tokens | None]:
        """The tokens of each range; None if their bytes aren't those of its text.

        Only a character that stands for a space in the pieces is spelled by
        other bytes than its own, and by fewer, so sizes tell.
        """
        # No token holds a line break beside another character, so nothing merges over it.
        b_ids = self.pieces.encode(["\n" + t for t in b_texts], num_threads=1)
        for a_text, b_text, a_start, b_start, a, b in zip(a_texts, b_texts, a_starts, b_starts,
                                                          self.words.encode(a_texts), b_ids):
            b = np.array(b[2:], np.uint32)
            a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            if any((ends[-1] if len(ends) else 0) != len(text.encode()) for ends, text in ((a_ends, a_text), (b_ends, b_text))):
                yield None
            else:
                yield Tokens(a, a_start + a_ends, b, b_start + b_ends)


def token_pair(folder: str | None = None) -> TokenPair:
    """This process's tokenizers; the folder defaults to $TOKENIZER_DIR."""
    paths = vocabulary_path(folder, VOCABULARY), vocabulary_path(folder, PIECES)
    return held(paths, lambda: TokenPair(*paths))


def counted(whole: Fragment | None) -> tuple[int, int, int, str, bytes]:
    """Counts, digest and links of a whole text: its last tokens of both end together."""
    if whole is None or not len(whole.head.a):
        return 0, 0, 0, "", b""
    groups = one_group(whole.head) + whole.closed
    links = np.stack([groups.a_last, groups.b_last]).astype("<u2")
    return groups.n_a, groups.n_b, len(groups.a_last), hashlib.sha256(groups.text.encode()).hexdigest(), links.tobytes()


def packed(part: Fragment | None) -> bytes:
    """The fragment in compressed bytes, since a long text's fragments meet in one row."""
    return zlib.compress(pickle.dumps(part), 1)


def unpacked(part: bytes) -> Fragment | None:
    return pickle.loads(zlib.decompress(part))


def _counts(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries run inside hand Python at most this many rows at a time, so that long texts don't add up."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256 and links of every document.

    ``links`` holds the ids that end each group, those of the first tokenizer
    before those of the second, as 16-bit integers. Texts that are NULL, empty
    or not spelled exactly by both tokenizers have no tokens.
    """
    @F.pandas_udf(RANGES)
    def ranges(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(token_pair(folder).ranges, texts)), dtype=object)

    @F.pandas_udf(f"{COUNTED}, fragment binary")
    def read(part: pd.DataFrame, parts: pd.Series) -> pd.DataFrame:
        out, pair = [], token_pair(folder)
        runs = (part["a"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE).to_numpy()
        for _, own in part.assign(b=part["b"].fillna(part["a"]), parts=parts).groupby(runs):
            own = own.fillna({"a": "", "b": "", "a_start": 0, "b_start": 0}).astype({"a_start": int, "b_start": int})
            for number, tokens in zip(own["parts"], pair.tokens(*(own[c].tolist() for c in ("a", "b", "a_start", "b_start")))):
                found = None if tokens is None else fragment(tokens)
                out.append((*counted(found), None) if number < 2 else (0, 0, 0, "", b"", packed(found)))
        return _counts([row[:-1] for row in out]).assign(fragment=[row[-1] for row in out])

    @F.pandas_udf("binary")
    def joined(fragments: pd.Series) -> pd.Series:
        return pd.Series([packed(_joined(own)) for own in fragments], dtype=object)

    @F.pandas_udf(COUNTED)
    def finished(fragments: pd.Series) -> pd.DataFrame:
        return _counts([counted(unpacked(own)) for own in fragments])

    # Only texts of more than one range are spread over tasks, so that the others stay where they are.
    is_long, text = F.coalesce(F.char_length("text") > RANGE_CHARS, F.lit(False)), F.concat(F.lit(" "), "text")
    one = F.struct(F.when(F.length("text") > 0, text).alias("a"), F.lit(None).cast("string").alias("b"),
                   F.lit(0).cast("bigint").alias("a_start"), F.lit(0).cast("bigint").alias("b_start"))
    single = docs.where(~is_long).select("doc_id", F.lit(0).cast("bigint").alias("row"), F.lit(1).alias("parts"),
                                         F.lit(0).alias("at"), one.alias("part"))
    cut = docs.where(is_long).select("doc_id", F.monotonically_increasing_id().alias("row"), ranges("text").alias("ranges"))
    spread = (cut.select("doc_id", "row", F.size("ranges").alias("parts"), F.posexplode("ranges").alias("at", "part"))
              .repartition("row", "at"))
    path = new_run_dir(docs.sparkSession, "token-groups")
    with rows_at_once(docs.sparkSession, ROWS_AT_ONCE):
        (single.unionByName(spread).select("doc_id", "row", "at", "parts", read("part", "parts").alias("found"))
         .write.parquet(f"{path}/ranges"))
    fragments = docs.sparkSession.read.parquet(f"{path}/ranges")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    long = fragments.where("parts > 1").select("doc_id", "row", "at", "found.fragment")
    most = fragments.agg(F.max("parts")).first()[0] or 0
    while most > 1:
        run = F.floor(F.col("at") / JOINED_AT_ONCE).alias("at")
        long = (long.groupBy("doc_id", "row", run).agg(F.sort_array(F.collect_list(F.struct("at", "fragment"))).alias("run"))
                .select("doc_id", "row", "at", joined("run.fragment").alias("fragment")))
        most = -(-most // JOINED_AT_ONCE)
    # Written once, so that later steps neither join again nor need a second Python worker for each task.
    with rows_at_once(docs.sparkSession, JOINED_ROWS_AT_ONCE):
        long.select("doc_id", finished("fragment").alias("found")).select("doc_id", "found.*").write.parquet(f"{path}/long")
    return (fragments.where("parts < 2").select("doc_id", "found.*").select(columns)
            .unionByName(docs.sparkSession.read.parquet(f"{path}/long")))


def _joined(fragments: list[bytes]) -> Fragment | None:
    """All fragments in one; None if a range isn't spelled exactly."""
    parts = list(map(unpacked, fragments))
    return None if any(part is None for part in parts) else reduce(join, parts)


def link_keys(links: bytes) -> np.ndarray:
    """Each link's two ids in one number."""
    a, b = np.frombuffer(links, "<u2").reshape(2, -1).astype(np.int64)
    return a << 32 | b


def link_counts(texts: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids ends a group together.

    The tokens of a pair end at the same byte, so one is the end of the other.
    The vocabularies bound how many such pairs there are, whatever the texts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sums = np.zeros((2, 0), np.int64)
        for batch in batches:
            new, n = np.unique(np.concatenate([keys[:0], *map(link_keys, batch["links"])]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([sums, n]), len(keys)).astype(np.int64)
        yield pd.DataFrame({"link": keys, "n": sums})

    return texts.select("links").mapInPandas(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def link_scores(links: Column, counts: DataFrame) -> Column:
    """struct(n_links, n_best, count_sum) by the counts of a text's links.

    A link is best if its count is the highest of its second id.
    """
    known = counts.toPandas().sort_values("link")
    keys, sums = (known[c].to_numpy(np.int64) for c in ("link", "n"))
    best = sums == known["n"].groupby(keys & 0xFFFFFFFF).transform("max").to_numpy()

    @F.pandas_udf("n_links bigint, n_best bigint, count_sum bigint")
    def scores(own: pd.Series) -> pd.DataFrame:
        places = [np.searchsorted(keys, link_keys(x)) for x in own]
        return pd.DataFrame([(len(at), int(best[at].sum()), int(sums[at].sum())) for at in places],
                            columns=["n_links", "n_best", "count_sum"])

    return scores(links)


def alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups and links of all documents, and how common their links are in all of them."""
    found = aligned(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return (found.withColumn("scores", link_scores(F.col("links"), link_counts(found)))
            .select("doc_id", "n_a", "n_b", "n_groups", "scores.*", "groups_sha256"))
