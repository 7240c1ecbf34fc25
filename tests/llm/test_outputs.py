"""Operators that arrange or score whole corpora: order, shards, packing, files, models."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casegrid.llm import languages, packing, sharding, token_files, tokens, toxicity
from casegrid.llm.ordering import with_next, with_total_before

ODD = [None, "", "a  b", " a", "a\n\nb", "a\nb c\n", "x\t\n y", "it's 's  <|endoftext|>", "é\r\nb", "\0a b", "a \x1c b",
       "Plain words, and more.\nNext line here.", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 100, t, "x") for i, t in enumerate(ODD * 3)] + [(0, None, "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_totals_and_next_rows_follow_the_key(spark):
    keys = random.Random(4).sample(range(10_000), 500)
    df = spark.createDataFrame([(k, k % 11) for k in keys], "k long, v long")
    got = {r.k: r.before for r in with_total_before(df, "k", "v", "before").collect()}
    nexts = {r.k: r.n for r in with_next(df, "k", ["v"], {"k": "n"}).collect()}
    keys.sort()
    assert got == {k: sum(x % 11 for x in keys[:i]) for i, k in enumerate(keys)}
    assert nexts == dict(zip(keys, keys[1:] + keys[:1]))


def test_one_row_is_its_own_next(spark):
    df = spark.createDataFrame([(5, "a")], "k long, v string")
    assert with_next(df, "k", ["v"], {"v": "n"}).first().n == "a"
    assert with_next(df.limit(0), "k", ["v"], {"v": "n"}).count() == 0


def test_cached_encoder_equals_the_tokenizer():
    texts = [t or "" for t in ODD]
    got = tokens.document_ids(texts)
    assert [x.tolist() for x in got] == [ids_of(t) for t in texts]


def test_encoder_is_right_for_any_white_space_with_a_full_cache(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    parts = ["a", "b c", "\n", " ", "\t", "'s", "é", "<|endoftext|>", "\x1c", "\0", "1", "...", "Ġ", "Ċ", "\r\n", "\x85"]
    rng = random.Random(3)
    texts = ["a  b\tc", "a\t \tb", *("".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000))]
    texts += [" " + t for t in texts]
    for special_as_text in (False, True):
        encoder = tokens.WordEncoder(tokens.vocabulary_path(None, tokens.VOCABULARY), special_as_text)
        for i in range(0, len(texts), 500):
            plain = encoder.tokenizer.encode_batch(texts[i:i + 500], add_special_tokens=False)
            assert [x.tolist() for x in encoder.encode(texts[i:i + 500])] == [x.ids for x in plain]


def test_special_tokens_in_texts_get_their_id():
    assert tokens.document_ids(["a<|endoftext|>"])[0].tolist() == [64, 50256, tokens.END_ID]


@pytest.mark.parametrize("ids", [[], [0], [2**64 - 1, 5, 2**60], list(range(3000)), [1] * 1000])
def test_pages_round_trip(ids):
    ids = np.array(ids, np.uint64)
    assert (token_files.decode_ids(token_files.encode_ids(ids)) == ids).all()


def test_token_files_keep_every_id(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    want = [(r.doc_id, len(i := ids_of(r.text)), zlib.crc32(np.array(i, "<u4").tobytes())) for r in docs.collect()]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def best_fit_decreasing(lengths, capacity):
    bins = []
    for n in sorted(lengths, reverse=True):
        fit = [i for i, room in enumerate(bins) if room >= n]
        if not fit:
            bins.append(capacity)
            fit = [len(bins) - 1]
        bins[min(fit, key=lambda i: bins[i])] -= n
    return sorted(bins)


def test_plan_equals_piecewise_best_fit():
    rng = random.Random(6)
    for capacity in (7, 64):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        rooms = {}
        for n, first, last, bin_, per, _ in packing.best_fit_plan({n: lengths.count(n) for n in lengths}, capacity):
            for k in range(last - first):
                rooms[bin_ + k // per] = rooms.get(bin_ + k // per, capacity) - n
        assert sorted(rooms.values()) == best_fit_decreasing(lengths, capacity)


def test_packed_sequences_are_gapless_and_whole(docs):
    rows = packing.packed_documents(docs, 64).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert sum(r.length for r in rows) == sum(len(ids_of(r.text)) for r in docs.collect())
    assert all(r.length == 64 for r in rows if r.piece > 0)


def test_shards_are_exact_and_repeatable(spark):
    df = spark.range(1000).withColumn("shard_key", F.lit("same"))
    rows = sharding.shuffle_into_shards(df, ["id"], 24).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, shards.values())) == [41] * 8 + [42] * 16
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    again = sharding.shuffle_into_shards(df.repartition(3), ["id"], 24).collect()
    assert {(r.id, r.shard, r.slot) for r in rows} == {(r.id, r.shard, r.slot) for r in again}


def test_columns_named_like_the_results_are_replaced(spark):
    df = spark.range(10).withColumn("shard", F.lit("x")).withColumn("slot", F.lit("y"))
    dealt = sharding.shuffle_into_shards(df, ["id"], 2, parts=4)
    assert dealt.columns == ["id", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in dealt.collect()) == [(s, n) for s in range(2) for n in range(5)]
    assert sharding.shuffle_into_shards(df.limit(0), ["id"], 2).count() == 0


def test_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(1)
    for good, bad, drawn in [(10, 0, 4), (0, 9, 3), (300, 700, 100), (3 * 10**10, 7 * 10**10, 10**6)]:
        draws = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(2000)]
        mean = drawn * good / (good + bad)
        assert abs(np.mean(draws) - mean) <= 5 * (mean / 2000) ** 0.5 and 0 <= min(draws) <= max(draws) <= drawn


def test_languages_on_held_out_documents(spark):
    found = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = languages.language_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = rows.join(found, "doc_id").where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    learned = languages.learn_prototypes(found)
    assert {r[0].lang for r in odd.select(languages.language(F.col("text"), learned)).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, f"common words {i}", "en") for i in range(3000)] + [(3000 + i, "kata yang jarang", "id") for i in range(3)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(languages.learn_prototypes(examples, 20, 10)) == {"en", "id"}


def test_profiles_need_no_more_room_than_allowed(monkeypatch):
    text = "".join(map(chr, random.Random(2).choices(range(0x4e00, 0x9fa5), k=30_000)))
    whole = languages.profile(text)
    monkeypatch.setattr(languages, "HELD_TRIGRAMS", 10)
    small = languages.TrigramVectors()
    monkeypatch.setattr(languages, "held", lambda name, make: small)
    assert np.allclose(languages.profile(text), whole, atol=1e-4) and small.held == 10


def test_gradients_equal_finite_differences():
    rng, network = np.random.default_rng(0), toxicity.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    inputs = np.vstack([np.zeros(toxicity.INPUTS), rng.standard_normal((9, toxicity.INPUTS))])
    windows, labels = rng.integers(1, 10, (5, 6)), np.array([0, 1, 1, 0, 1])
    windows[0, 3:] = 0

    def loss():
        p = network.score(inputs, windows)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in network.gradients(inputs, windows, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = network.p[name][at]
        network.p[name][at] = kept + 1e-2
        high = loss()
        network.p[name][at] = kept - 1e-2
        low = loss()
        network.p[name][at] = kept
        assert abs((high - low) / 2e-2 - gradient[at]) < 2e-3 + 0.03 * abs(gradient[at]), name


def test_labels_of_one_class_decide_alone():
    for labels, low, high in (([1, 1], 0.9, 1), ([0, 0], 0, 0.1), ([], 0, 0.1)):
        model = toxicity.fit(["some text", "another"][:len(labels)], labels)
        inputs, network = toxicity.WordInputs(model["words"], model["groups"]), toxicity.Network()
        network.p = model["weights"]
        assert low <= toxicity.score_texts(["any words"], inputs, network)[0] <= high


def test_long_documents_teach_too(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: seen.extend(texts))
    docs = spark.createDataFrame([(1, "bad " * 9000, 0), (2, None, 0), (3, "fine", 0)], "doc_id long, text string, toxic int")
    toxicity.learn_toxicity(docs, spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, toxic int"))
    assert sorted(map(len, seen)) == [4, toxicity.SAMPLE_CHARS]


def test_toxic_words_score_high_anywhere_in_a_text():
    # The texts are made up for this test.
    rng = random.Random(8)
    clean = [" ".join(rng.choices([f"word{i:c}" for i in range(97, 123)], k=80)) for _ in range(300)]
    toxic = [t.replace(" ", " wretch ", 1 + i % 3) for i, t in enumerate(clean[:60])]
    model = toxicity.fit(clean[60:] + toxic, [0] * 240 + [1] * 60)
    inputs, network = toxicity.WordInputs(model["words"], model["groups"]), toxicity.Network()
    network.p = model["weights"]
    long = " ".join(clean[60:90])
    scores = toxicity.score_texts([long, long + " wretch wretch " + long, "", None], inputs, network)
    assert scores[0] < 0.3 < scores[1] and scores[2] == scores[3] == 0
