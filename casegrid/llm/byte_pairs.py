"""Byte-pair encoding by guessing and checking, and decoding.

Each word is first cut greedily into the longest known tokens. These are the
ids that merging would give exactly if every two neighbours are what merging
their joint text gives. All pairs of a batch are checked at once; only words
with a pair that fails are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.held import held
from casegrid.llm.tokens import CHARS_AT_ONCE, KnownWords, vocabulary_path

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
END = "\n"  # Stands for WORD_END; no vocabulary spells a byte like this.
NEVER = np.iinfo(np.int64).max
CONTROLS = "\x1c\x1d\x1e\x1f"


class PairMerges:
    """The merges of a vocabulary. Steps are numbered by rank; symbols made by none have step -1."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.size = max(vocabulary.values(), default=0) + 1
        self.step = np.full(self.size, -1, np.int64)
        self.left, self.right = np.full((2, self.size), -1, np.int64)
        keys, self.made = np.zeros((2, len(merges)), np.int64)
        for step, (a, b) in enumerate(merges):
            left, right, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            keys[step], self.made[step] = left * self.size + right, both
            self.step[both], self.left[both], self.right[both] = step, left, right
        order = np.argsort(keys)
        self.keys, self.steps = np.append(keys[order], NEVER), np.append(order, NEVER)

    def step_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The step that merges each pair, ``NEVER`` if none does."""
        keys = a * self.size + b
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.steps[place], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the joint text of each a and b gives just these two tokens.

        Both tokens are taken apart, the one made later first, down to the
        symbols beside the border. A merge over the border counts if it comes
        before the step that takes one of its halves away. With ``before``,
        merges from that step on don't count.
        """
        good, at = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER) if before is None else before
        while len(at):
            crossed = self.step_of(a, b) < limit
            good[at[crossed]] = False
            from_left = self.step[a] > self.step[b]
            later = np.where(from_left, self.step[a], self.step[b])
            # Of equal steps the left one goes first.
            limit = np.where(from_left, later, later + 1)
            a, b = np.where(from_left, self.right[a], a), np.where(from_left, b, self.left[b])
            more = ~crossed & (later >= 0)
            at, a, b, limit = at[more], a[more], b[more], limit[more]
        return good

    def reachable(self) -> np.ndarray:
        """The tokens that their own text is merged to."""
        made = np.flatnonzero(self.step >= 0)
        good = np.ones(self.size, bool)
        good[made] = self.compatible(self.left[made], self.right[made], self.step[made])
        for token in made[np.argsort(self.step[made])]:
            good[token] &= good[self.left[token]] and good[self.right[token]]
        return good

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """The symbols of each word merged step by step, all words side by side.

        Each round applies every word's earliest merge wherever it fits. Merges
        of a token come after the one that makes it, so none is passed over.
        """
        ids = np.fromiter(chain.from_iterable(words), np.int64)
        owner, done = np.repeat(np.arange(len(words)), list(map(len, words))), []
        while len(ids):
            steps = np.append(np.where(owner[1:] == owner[:-1], self.step_of(ids[:-1], ids[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(steps, starts), np.diff(starts, append=len(ids)))
            done.append((owner[least == NEVER], ids[least == NEVER]))
            at = np.flatnonzero((steps == least) & (least < NEVER))
            # Of pairs that overlap, as in a run of one symbol, every other is merged.
            first = np.diff(at, prepend=-2) > 1
            at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            ids[at] = self.made[steps[at]]
            kept = least < NEVER
            kept[at + 1] = False
            ids, owner = ids[kept], owner[kept]
        if not done:
            return []
        owner, ids = map(np.concatenate, zip(*done))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words)))[:-1]
        return [x.tolist() for x in np.split(ids[order], ends)]


class PairEncoder:
    """Ids of texts by a vocabulary with word ends, and texts of ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairMerges(model["vocab"], merges)
        good = self.pairs.reachable()
        spelled = {t[:-len(WORD_END)] + END if t.endswith(WORD_END) else t: i for t, i in model["vocab"].items()}
        self.symbols = {t: i for t, i in spelled.items() if self.pairs.step[i] < 0}
        self.tokens = {t: i for t, i in spelled.items() if good[i]}
        self.longest = max(map(len, self.tokens), default=0)
        self.texts = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.known = KnownWords()

    def _guess(self, word: str) -> list[int]:
        """The longest known tokens from left to right."""
        ids, at, last = [], 0, len(word) - 2
        while at < len(word):
            # The last character and END are one symbol.
            end = len(word) if at + self.longest > last else at + self.longest
            while end > at and (token := self.tokens.get(word[at:end])) is None:
                end = min(end - 1, last)
            ids.append(token)
            at = end
        return ids

    def _symbols(self, word: str) -> list[int]:
        return [self.symbols[c] for c in [*word[:-2], word[-2:]]]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of distinct words, which are spelled byte by byte and closed by ``END``."""
        guesses = list(map(self._guess, words))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = inner[~self.pairs.compatible(ids[inner], ids[inner + 1])]
        wrong = np.unique(owner[failed]).tolist()
        for n, ids in zip(wrong, self.pairs.merge([self._symbols(words[n]) for n in wrong])):
            guesses[n] = ids
        return guesses

    def _spell(self, chunk: str) -> list[str]:
        """The words in a run without white space."""
        if chunk.isascii() and chunk.isalpha():
            # Plain letters are one word, and only their case is normalised.
            return [chunk.lower() + END]
        return [] if chunk in self.special else [piece + END for piece, _ in self.split(self.normalize(chunk))]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of runs without white space."""
        spelled = list(map(self._spell, chunks))
        words = list(dict.fromkeys(chain.from_iterable(spelled)))
        ids = dict(zip(words, self.encode_words(words)))
        rows = [[self.special[c]] if c in self.special else list(chain.from_iterable(map(ids.__getitem__, own)))
                for c, own in zip(chunks, spelled)]
        self.known.add(chunks, np.fromiter(chain.from_iterable(rows), np.uint32), np.cumsum(list(map(len, rows))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. The string of a special token gets that token's id."""
        split = []
        for text in texts:
            if any(s in text for s in self.special):
                text = self.special_pattern.sub(r" \g<0> ", text)
            # These controls are no white space to the vocabulary, but they are to Python.
            split.append(re.split("[ \t-\r]+", text) if any(c in text for c in CONTROLS) else text.split())
        if new := self.known.missing(set().union(*split)):
            self._learn(new)
        ids, edges = self.known.ids_of(chain.from_iterable(split))
        cuts = edges[np.cumsum([0, *map(len, split)])]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, word ends included, with a space between them."""
        return " ".join(map(self.texts.__getitem__, ids.tolist()))


def pair_encoder(folder: str | None = None) -> PairEncoder:
    """This process's encoder; the folder defaults to $TOKENIZER_DIR."""
    path = vocabulary_path(folder, VOCABULARY)
    return held(path, lambda: PairEncoder(path))


def _runs(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in runs of bounded size; NULL ones empty."""
    filled = texts.fillna("")
    for _, run in filled.groupby((filled.str.len().cumsum() // CHARS_AT_ONCE).to_numpy()):
        yield run.tolist()


def token_ids(text: Column, folder: str | None = None) -> Column:
    """The ids of a text as an array; empty for NULL."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.int32) for run in _runs(texts) for x in pair_encoder(folder).encode(run)], dtype=object)

    return ids(text)


def token_text(ids: Column, folder: str | None = None) -> Column:
    """The decoded text of an array of ids; NULL for NULL."""
    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else pair_encoder(folder).decode(np.asarray(x, np.int64)) for x in arrays],
                         dtype=object)

    return text(ids)


def token_digests(text: Column, folder: str | None = None) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256) of a text's ids and of what they decode to."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder, rows = pair_encoder(folder), []
        for run in _runs(texts):
            rows += [(len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                      hashlib.sha256(coder.decode(ids).encode()).hexdigest()) for ids in coder.encode(run)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def pair_encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and decoded texts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", token_digests(F.col("text")).alias("found")).select("doc_id", "found.*")
