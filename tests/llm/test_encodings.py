"""Texts cut, encoded and aligned: fill-in-the-middle forms, byte pairs, two tokenizers side by side."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casegrid.llm import byte_pairs, fill_in_middle, token_alignment

ODD = [None, "", " ", "a", " a", "a ", "\t\n a\x0b b \r", "é è\x1c漢字 𝔘 x", "with <S> inside", "<P", "word " * 9000, "漢" * 50_000,
       "a\x85b\xa0c d", "It's THE <|endoftext|>end<|startoftext|>", "ΑΣ İstanbul Ǆ é ́x", "aaaaaaaaaaaaaaa" * 40,
       "x</w> </w>", "1234 !?!?!?... (a,b)", "\x00\x1d\x1e a\x1fb"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fill_in_middle_by_hand(doc_id, text):
    text = text or ""
    units = re.findall("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("frame_bytes", [5, 1 << 15])
def test_framed_texts_are_cut_like_whole_ones(monkeypatch, frame_bytes):
    monkeypatch.setattr(fill_in_middle, "FRAME_BYTES", frame_bytes)
    forms = set()
    for doc_id in range(600):
        text = ODD[doc_id % len(ODD)] if frame_bytes > 5 or doc_id % len(ODD) != 10 else "short words " * 9
        draw = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
        *counts, output = fill_in_middle.arranged(*fill_in_middle.framed(text), draw)
        assert (*counts, b"".join(map(fill_in_middle.unpack, output)).decode()) == fill_in_middle_by_hand(doc_id, text)
        assert fill_in_middle.digest(fill_in_middle.original(output, counts[1])) == sha(text or "")
        forms.add(counts[1])
    assert forms == {"plain", "spm", "psm"}


def test_fill_in_middle_report(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD * 2)] + [(None, "no id here", "x"), (2**60 + 1, "a b c", "x"), (3, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = fill_in_middle.fill_in_middle_report(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, _ in rows:
        *counts, output = fill_in_middle_by_hand(doc_id, text)
        want.append((doc_id, *counts, sha(output), sha(text or "")))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    fill_in_middle.write_frames(docs, f"{tmp_path}/frames")
    texts = fill_in_middle.fill_in_middle(spark.read.parquet(f"{tmp_path}/frames")).select(fill_in_middle.frame_text(F.col("output")))
    assert sorted(r[0] for r in texts.collect()) == sorted(fill_in_middle_by_hand(*r[:2])[-1] for r in rows)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


def test_guessed_pairs_equal_the_tokenizer(word_tokenizer, monkeypatch):
    monkeypatch.setattr("casegrid.llm.tokens.CACHED_WORDS", 500)
    rng, coder = random.Random(5), byte_pairs.pair_encoder()
    words = [t.replace("</w>", "") for t in word_tokenizer.get_vocab()]
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinst", k=rng.randint(1, 30))) for _ in range(4000)]
    texts += ["".join(rng.choices(["é", "ß", "Σ", " ", "́", "中", "ก", "\n", "'S", "0", "-", "a"], k=9)) for _ in range(2000)]
    for i in range(0, len(texts), 1000):
        own = coder.encode(texts[i:i + 1000])
        plain = word_tokenizer.encode_batch(texts[i:i + 1000], add_special_tokens=False)
        assert [x.tolist() for x in own] == [x.ids for x in plain]
        assert list(map(coder.decode, own)) == [word_tokenizer.decode(x.ids, skip_special_tokens=False) for x in plain]


def test_compatible_pairs_are_those_that_merging_leaves():
    rng, merges = random.Random(1), []
    vocabulary = {c: i for i, c in enumerate("abc")}
    while len(merges) < 40:
        a, b = rng.choices(list(vocabulary), k=2)
        if a + b not in vocabulary and len(a + b) < 7:
            vocabulary[a + b] = len(vocabulary)
            merges.append([a, b])
    pairs, names = byte_pairs.PairMerges(vocabulary, merges), list(vocabulary)
    good = pairs.reachable()

    def merged(texts):
        out = []
        for text in texts:
            ids = [vocabulary[c] for c in text]
            while steps := [(merges.index([names[a], names[b]]), i) for i, (a, b) in enumerate(zip(ids, ids[1:]))
                            if [names[a], names[b]] in merges]:
                step, i = min(steps)
                ids[i:i + 2] = [vocabulary["".join(merges[step])]]
            out.append(ids)
        assert pairs.merge([[vocabulary[c] for c in t] for t in texts]) == out
        return out

    assert good.tolist() == [ids == [i] for i, ids in enumerate(merged(names))]
    a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(good), np.flatnonzero(good)))
    want = [ids == [x, y] for x, y, ids in zip(a, b, merged([names[x] + names[y] for x, y in zip(a, b)]))]
    assert pairs.compatible(a, b).tolist() == want


def test_pair_encoding_report(spark, tmp_path, word_tokenizer):
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(None, "no id", 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = byte_pairs.pair_encoding_report(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, _ in rows:
        ids = word_tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(word_tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    ids = byte_pairs.token_ids(F.col("text"))
    again = docs.limit(5).select(byte_pairs.token_text(ids), F.size(ids)).collect()
    assert again[3][0] == "a</w>" and again[0][1] == 0


@pytest.fixture(scope="module")
def pair():
    return token_alignment.token_pair()


def groups_by_hand(pair, text):
    """Ids of both tokenizers in groups, from the whole text at once."""
    if not text:
        return []
    a = pair.words.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pair.pieces.encode(text)
    if b"".join(pair.b_bytes[i] for i in b) != (" " + text).encode():
        return []
    ends = [dict(zip(np.cumsum([len(names[i]) for i in ids]).tolist(), range(1, len(ids) + 1)))
            for ids, names in ((a, pair.a_bytes), (b, pair.b_bytes))]
    cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]


ALIGNED = [*(t for t in ODD if t is None or len(t) < 1000), "a ▁ b", "漢字かな交じり文です。" * 30, "don't stop, it's <s> 12345 </s>" * 9,
           "Überraschung im größten Café " * 20, "  two  spaces\n\n\nlines\tand\ttabs  " * 5, "\n", "x" * 300]


@pytest.mark.parametrize("size", [1, 7, 40, 50_000])
def test_ranges_join_to_the_alignment_of_the_whole(pair, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", size)
    for text in ALIGNED:
        ranges = pair.ranges(text)
        found = [None if t is None else token_alignment.fragment(t) for r in ranges for t in pair.tokens(
            [r["a"]], [r["a"] if r["b"] is None else r["b"]], [r["a_start"]], [r["b_start"]])]
        groups = groups_by_hand(pair, text)
        digest = sha(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)) if groups else ""
        want = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), digest
        if any(f is None for f in found):
            assert not groups
            continue
        for order in (found, [reduce(token_alignment.join, found[i:i + 3]) for i in range(0, len(found), 3)]):
            whole = reduce(token_alignment.join, order) if order else None
            assert token_alignment.counted(whole)[:4] == want, text


def test_alignment_report(spark, tmp_path, pair, monkeypatch):
    rows = [(i, t, 7) for i, t in enumerate(ALIGNED * 2)] + [(None, "no id", 7), (None, "no id", 7)]
    rows += [(1000, " ".join(f"word{i % 97} und" for i in range(150_000)), 7), (1001, "text " * 30_000 + "▁", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    got = token_alignment.alignment_report(spark, str(tmp_path)).collect()
    groups = [groups_by_hand(pair, t) for _, t, _ in rows]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for (doc_id, _, _), own in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        want.append((doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), sha(text) if own else ""))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_reports_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for report in (token_alignment.alignment_report, byte_pairs.pair_encoding_report, fill_in_middle.fill_in_middle_report):
        assert report(spark, str(tmp_path)).count() == 0
