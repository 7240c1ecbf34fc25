"""All stages of the corpus pipeline over a small table with odd rows."""

import random

import corpus_pipeline

TOPICS = [[f"{a}{b}" for a in "kmnprst" for b in ("ara", "ilo", "uma", "eni", "oka")], [f"{a}{b}" for a in "bdfghw" for b in ("ight", "ound", "ash", "ould")]]
ITEM = "which of these three rivers carries the most water into the sea during a dry summer"


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, extra string").write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 0, int("wretch" in (r[1] or ""))) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    # The texts are made up for this test; "wretch" marks those labelled toxic.
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices(TOPICS[n % 2], k=60)), ("aa", "bb")[n % 2], "x") for n in range(200)]
    rows += [(200 + n, rows[n][1].replace(" ", " wretch ", 5), rows[n][2], "x") for n in range(100, 140)]
    rows += [(400, rows[3][1], "bb", "copy"), (401, None, None, None), (402, "", "aa", ""), (403, "12 ?!", None, "x"),
             (404, f"{rows[4][1]} {ITEM} {rows[6][1]}", "aa", "leak"), (None, " ".join(rng.choices(TOPICS[0], k=3000)), "aa", "x")]
    write_tables(spark, tmp_path, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert not kept & {400, 401, 402, 403, 404} and None in kept
    assert len(kept & set(range(200))) >= 195 and len(kept & set(range(300, 340))) <= 4
    assert all(r.length <= 1024 for r in packed)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
