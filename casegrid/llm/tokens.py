"""Token ids of whole texts from a public tokenizer file, cached by word."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd

from casegrid.llm.held import held

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
CACHED_WORDS = 500_000
CHARS_AT_ONCE = 2_000_000


class KnownWords:
    """The ids of words seen before, one word after another in one array."""

    def __init__(self, most: int | None = None) -> None:
        self.most = most
        self.at: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def ids_of(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and where each word starts and the last ends."""
        at = np.fromiter(map(self.at.__getitem__, words), np.int64)
        sizes = self.starts[at + 1] - self.starts[at]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(edges[-1]) + np.repeat(self.starts[at] - edges[:-1], sizes)], edges

    def missing(self, words: set[str]) -> list[str]:
        """Those words not known yet, in order. Others are forgotten when there are too many."""
        if len(self.at) > (self.most or CACHED_WORDS):
            kept = [w for w in words if w in self.at]
            ids, starts = self.ids_of(kept)
            self.at, self.ids, self.starts = dict(zip(kept, range(len(kept)))), ids, starts
        return sorted(words.difference(self.at))

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.at.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer always starts anew at a single space or line break between
    words. So the ids of a text are those of its words in turn, each with the
    space or line break before it. Texts with other white space (blank lines,
    tabs, doubled spaces) go through the tokenizer whole, as do those with the
    string of a special token, which gets that token's id unless
    ``special_as_text`` is set.
    """

    def __init__(self, path: str, special_as_text: bool = False, cached_words: int | None = None):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # The vocabulary spells a space Ġ and a line break Ċ.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.known = KnownWords(cached_words)

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        ids = self._encode_whole("".join([w if w[0] == "\n" else " " + w for w in words]))
        self.known.add(words, ids, np.append(np.flatnonzero(self.opens[ids])[1:], len(ids)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        split, whole, added = [], {}, np.ones(len(texts), np.int64)
        for n, text in enumerate(texts):
            body = text.removeprefix(" ")
            words = body.split()
            if (len(words) == 1 + body.count(" ") + body.count("\n") and len(" ".join(words)) == len(body)
                    and not any(s in text for s in self.special)):
                # A line break is put before a text without a space; its id is left out below.
                added[n] = len(body) == len(text)
                split.append(("\n" * added[n] + body.replace("\n", " \n")).split(" "))
            else:
                whole[n] = self._encode_whole(text)
                split.append([])
        # The tokenizer is faster on words in order, as like ones share its lookups.
        if new := self.known.missing(set().union(*split)):
            self._learn(new)
        ids, edges = self.known.ids_of(chain.from_iterable(split))
        cuts = edges[np.cumsum([0, *map(len, split)])]
        return [whole[n] if n in whole else ids[cuts[n] + added[n]:cuts[n + 1]] for n in range(len(texts))]


def vocabulary_path(folder: str | None, name: str) -> str:
    """A vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(folder: str | None = None) -> WordEncoder:
    """This process's encoder."""
    path = vocabulary_path(folder, VOCABULARY)
    return held(path, lambda: WordEncoder(path))


def in_chunks(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows in runs of about ``CHARS_AT_ONCE`` characters; NULL texts empty."""
    for batch in batches:
        batch = batch.assign(**{column: batch[column].fillna("")})
        group = batch[column].str.len().cumsum() // CHARS_AT_ONCE
        for _, rows in batch.groupby(group.to_numpy(), sort=True):
            yield rows


def document_ids(texts: list[str], folder: str | None = None) -> list[np.ndarray]:
    """The ids of each document, closed by the end id."""
    return [np.append(ids, np.uint32(END_ID)) for ids in encoder(folder).encode(texts)]
