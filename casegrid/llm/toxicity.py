"""Toxicity scores from a bidirectional gated recurrent network in numpy.

The network reads a window of words, forwards and backwards, and pools its
states by attention. A word's inputs are how much more often the word itself,
and the character groups in it, occur in toxic training documents. A document
scores as its most toxic window, over overlapping windows that cover it all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.languages import held_out

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 4
SAMPLE, SAMPLE_CHARS = 4000, 20_000
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 400_000
THRESHOLD = 0.3


def letters(word: str) -> str:
    """The word's letters in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def char_groups(word: str) -> set[str]:
    """Groups of four characters, the word's edges included."""
    edged = f"^{word}$"
    return {edged[i:i + 4] for i in range(max(1, len(edged) - 3))}


def log_odds(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int, least: int = 5) -> dict[str, float]:
    """Log of how much more often each key occurs in toxic documents."""
    base = np.log((n_clean + 1) / (n_toxic + 1))
    return {k: float(np.log((toxic[k] + 0.5) / (clean[k] + 0.5)) + base)
            for k in toxic.keys() | clean.keys() if toxic[k] + clean[k] >= least}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WordInputs:
    """Input rows of words, computed once for each distinct word."""

    def __init__(self, words: dict[str, float], groups: dict[str, float]):
        self.words, self.groups = words, groups
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = np.zeros((1, INPUTS), np.float32)

    def _row(self, raw: str) -> tuple[float, ...]:
        word = letters(raw)
        if not word:
            return 0.0, 0.0, 0.0, 0.0
        odds = [self.groups.get(g, 0.0) for g in char_groups(word)]
        return self.words.get(word, 0.0) / 4, max(odds) / 4, sum(odds) / len(odds) / 4, 1.0

    def of(self, words: list[str]) -> np.ndarray:
        """Each word's row in ``rows``; row 0 stands for no word."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = sorted(set(words).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate([self.rows, np.array([self._row(w) for w in new], np.float32)])
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))


def windows_of(rows: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all documents, and the document of each.

    ``rows`` has the documents' words one after another. The last window may
    reach past its document and is filled with 0. Empty documents have none.
    """
    sizes = np.array(sizes, np.int64)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(sizes)), count)
    inside = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    places = inside[:, None] + np.arange(WINDOW)
    ends = np.cumsum(sizes)
    flat = np.minimum(places + (ends - sizes)[doc][:, None], max(len(rows) - 1, 0))
    return np.where(places < sizes[doc][:, None], rows[flat] if len(rows) else 0, 0), doc


class Network:
    """Two gated recurrent layers, attention pooling and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.p = {"attend": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.full(1, -2.0, np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": small(INPUTS, 3 * HIDDEN), f"u{side}": small(HIDDEN, 3 * HIDDEN),
                       f"c{side}": np.zeros(3 * HIDDEN, np.float32)}

    def _states(self, side: str, inputs: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
        """The layer's state after each word; ``keep`` gets what training needs."""
        fed, u = inputs @ self.p[f"w{side}"] + self.p[f"c{side}"], self.p[f"u{side}"]
        h = np.zeros((len(windows), HIDDEN), np.float32)
        out = np.empty((windows.shape[1], len(windows), HIDDEN), np.float32)
        for t in range(windows.shape[1])[:: 1 if side == "f" else -1]:
            x = fed[windows[:, t]]
            gates = sigmoid(x[:, : 2 * HIDDEN] + h @ u[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, n))
            h = h + z * (n - h)
            out[t] = h
        return out

    def score(self, inputs: np.ndarray, windows: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Each window's chance of being toxic."""
        for side in "fb":
            if kept is not None:
                kept[side] = []
        states = np.concatenate([self._states(s, inputs, windows, None if kept is None else kept[s]) for s in "fb"], 2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * (windows.T > 0)
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if kept is not None:
            kept |= {"states": states, "weight": weight, "pooled": pooled}
        return sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def gradients(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of the windows."""
        kept: dict = {}
        error = ((self.score(inputs, windows, kept) - labels) / len(labels)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        g = {"out": error @ kept["pooled"], "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        by_weight = np.einsum("bh,tbh->tb", pooled, states)
        by_score = weight * (by_weight - (weight * by_weight).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", by_score, states)
        by_state = weight[:, :, None] * pooled + by_score[:, :, None] * self.p["attend"]
        for k, side in enumerate("fb"):
            own, u = by_state[:, :, k * HIDDEN:(k + 1) * HIDDEN], self.p[f"u{side}"]
            gw, gu, gc = (np.zeros_like(self.p[f"{x}{side}"]) for x in "wuc")
            back = np.zeros_like(own[0])
            for t, h, z, r, n in reversed(kept[side]):
                back = back + own[t]
                to_n = back * z * (1 - n * n)
                to_rh = to_n @ u[:, 2 * HIDDEN:].T
                gates = np.concatenate([back * (n - h) * z * (1 - z), to_rh * h * r * (1 - r)], 1)
                gu += np.concatenate([h.T @ gates, (r * h).T @ to_n], 1)
                both = np.concatenate([gates, to_n], 1)
                gw += inputs[windows[:, t]].T @ both
                gc += both.sum(0)
                back = back * (1 - z) + to_rh * r + gates @ u[:, : 2 * HIDDEN].T
            g |= {f"w{side}": gw, f"u{side}": gu, f"c{side}": gc}
        return g


def highest(scores: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """The index of each document's highest window, -1 where it has none."""
    best = np.full(n_docs, -1)
    order = np.argsort(scores, kind="stable")
    best[doc[order]] = order
    return best


def score_windows(network: Network, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Scores of any number of windows, a few thousand in memory at a time."""
    return np.concatenate([network.score(inputs, windows[at:at + 4096]) for at in range(0, max(len(windows), 1), 4096)])


def fit(texts: list[str], toxic: list[int], rounds: int = 12) -> dict:
    """Train on whole texts labelled 0 or 1; returns the model as plain data.

    Labels hold for documents, so the network learns from one window of each:
    first the one with the strongest inputs, later the one it finds most toxic.
    """
    texts, toxic = (list(x) for x in zip(*dict(zip(texts, toxic)).items())) if texts else ([], [])
    labels, split = np.array(toxic, np.float32), [t.split() for t in texts]
    words, groups = (Counter(), Counter()), (Counter(), Counter())
    for own, label in zip(split, toxic):
        distinct = {letters(w) for w in set(own)} - {""}
        words[label].update(distinct)
        groups[label].update(set().union(*map(char_groups, distinct)))
    n = int(labels.sum()), int(len(labels) - labels.sum())
    tables = [log_odds(c[1], c[0], *n) for c in (words, groups)]
    inputs, network = WordInputs(*tables), Network()
    model = {"words": tables[0], "groups": tables[1], "weights": network.p}
    if not all(n):
        # Nothing to tell apart: every text is like those seen, or clean if none were.
        network.p |= {k: np.zeros_like(v) for k, v in network.p.items()}
        network.p["bias"] += 4 if n[0] else -4
        return model
    windows, doc = windows_of(inputs.of([w for own in split for w in own]), [len(own) for own in split])
    strength = inputs.rows[windows].max(axis=1)[:, :2].sum(axis=1)
    rng, moments, step = np.random.default_rng(2), {k: [0.0, 0.0] for k in network.p}, 0
    best = highest(strength, doc, len(texts))
    for turn in range(rounds):
        if turn in (rounds // 3, 2 * rounds // 3):
            best = highest(score_windows(network, inputs.rows, windows), doc, len(texts))
        chosen = rng.permutation(best[best >= 0])
        for batch in np.array_split(chosen, -(-len(chosen) // 64)):
            step += 1
            for k, g in network.gradients(inputs.rows, windows[batch], labels[doc[batch]]).items():
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                network.p[k] = (network.p[k] - 0.01 * (m[0] / (1 - 0.9**step))
                                / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def score_texts(texts: list[str], inputs: WordInputs, network: Network) -> np.ndarray:
    """Scores of whole texts; texts without words score 0."""
    out, start = np.zeros(len(texts)), 0
    while start < len(texts):
        split, held, end = [], 0, start
        while end < len(texts) and held < WORDS_AT_ONCE:
            split.append((texts[end] or "").split())
            held, end = held + len(split[-1]), end + 1
        rows = inputs.of([w for own in split for w in own])
        windows, doc = windows_of(rows, list(map(len, split)))
        np.maximum.at(out, start + doc, score_windows(network, inputs.rows, windows))
        start = end
    return out


def toxicity(text: Column, model: dict) -> Column:
    """A text's score between 0 and 1; NULL texts count as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inputs, network = WordInputs(model["words"], model["groups"]), Network()
        network.p = model["weights"]
        for texts in batches:
            yield pd.Series(score_texts(texts.tolist(), inputs, network))

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict:
    """Fit the network on up to ``sample`` labelled documents, chosen by a hash.

    A longer document teaches by one stretch of ``SAMPLE_CHARS`` characters, at
    a place chosen by a hash, which bounds the text that reaches the driver.
    Rows without text or label teach nothing. Labels of one class only give a
    model that scores every text as that class.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    places = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    stretch = F.substring("text", F.pmod(F.xxhash64("doc_id"), places).cast("int") + 1, F.lit(SAMPLE_CHARS))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", stretch.alias("text"), "toxic").orderBy("doc_id", "text").collect())
    return fit([r["text"] for r in rows], [int(r["toxic"]) for r in rows])


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) of all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = learn_toxicity(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
