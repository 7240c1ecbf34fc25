"""Operators that find things: fingerprints, near-duplicates, benchmark items, licences, URLs."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from casegrid.llm import decontamination, fingerprints, licenses, near_duplicates, url_filter
from casegrid.operators.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def reference_simhash(text, length=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [None, "", "  \t", "One", "ONE", "é É", "a b", "a\x1cb c d e"]
    for _ in range(12):
        words = rng.choices(WORDS, k=150)
        rows.append(" ".join(words))
        for _ in range(6):
            words = list(words)
            words[rng.randrange(150)] = rng.choice(WORDS)
            rows.append(" ".join(words))
    return rows


def test_near_duplicate_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {i * 3: reference_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % 2**64 for r in rows} == prints
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = near_duplicates.keep_first_of_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns or set(kept.columns) == set(docs.columns)


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    first, other = " ".join(WORDS[:90]), " ".join(WORDS[90:180])
    rows = [(5, first, "a"), (5, other, "b"), (7, other, "c"), (None, first, "d"), (None, "only here", "e"),
            (None, "only here", "e")]
    kept = near_duplicates.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string, component string"))
    assert sorted(tuple(r) for r in kept.where("doc_id = 5").collect()) == sorted(rows[:2])
    assert [tuple(r) for r in kept.where("doc_id is null").collect()] == [rows[4]]
    assert kept.count() == 3


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_grid_misses_no_close_fingerprints(spark, max_bits):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    near = [int(b) ^ (sum(1 << int(k) for k in rng.choice(63, max_bits, replace=False))) for b in base]
    fps = spark.createDataFrame([(int(x),) for x in {*map(int, base), *near}], "fp long")
    cells = near_duplicates.grid_cells(fps, max_bits).cache()
    meet = (cells.where("own").alias("a").join(cells.alias("b"), "cell")
            .select(F.col("a.fp").alias("x"), F.col("b.fp").alias("y")).distinct().collect())
    met = {frozenset((r.x, r.y)) for r in meet}
    assert all(frozenset((int(a), b)) in met for a, b in zip(base, near))


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_fingerprints_follow_the_majority_of_shingles(spark, texts):
    long = " ".join(WORDS * 3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, long, long])] + [(0, None, 1)],
                                 "doc_id long, text string, copies int")
    rows = {r.doc_id: r for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert {i: rows[i].fingerprint.hi % 2**64 for i in rows} == {
        i: reference_simhash(t, 5) for i, t in enumerate([*texts, long, long])}
    assert rows[0].copies == 2 and tuple(rows[0].fingerprint) == (0, 0)
    assert rows[len(texts)].fingerprint == rows[len(texts) + 1].fingerprint


def test_fingerprint_report_edits_each_text_with_the_next(spark, tmp_path):
    rows = [(4, "four five six seven"), (1, "one"), (2, None), (3, "é" * 9), (3, "é" * 9), (None, "x y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.fingerprint_report(spark, str(tmp_path)).collect()
    edited = {None: ["x o"], 1: ["on"], 2: [""], 3: ["é" * 9, "é" * 5 + "four"], 4: ["four five x y"]}
    want = sorted(hashlib.sha256(t.encode()).hexdigest() for ts in edited.values() for t in ts)
    assert sorted(r.edited_sha256 for r in found) == want
    assert sorted(r.near_next for r in found if r.doc_id == 3)[-1] == 1.0


def test_fingerprint_report_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert fingerprints.fingerprint_report(spark, str(tmp_path)).count() == 0


def test_fingerprint_radius_search_equals_brute_force(spark):
    rng = random.Random(1)
    values = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(60)]
    values += [(hi ^ 1 << rng.randrange(63), lo ^ 1 << rng.randrange(63)) for hi, lo in values]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] + [(values[0],)] * 5,
                               "fingerprint struct<hi: bigint, lo: bigint>")
    found = {(tuple(r["query"]), tuple(r.found)): r.bits for r in fingerprints.within_radius(df, df, 3).collect()}
    bits = {(a, b): (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count() for a in values for b in values}
    assert found == {k: n for k, n in bits.items() if n <= 3}


def edit_distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abcd", k=rng.randint(0, 25)))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        assert decontamination.edit_distance_within(item, text, masks)[0] == edit_distance_to_part(item, text)


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seventeen zebras quietly watch from the hill"
    edited = item.replace("quick", "quack").replace("zebras", "zebra")
    docs = spark.createDataFrame([(1, "start " + item.upper() + "!! end"), (2, edited), (3, "fox " * 50), (4, None),
                                  (5, ""), (6, item[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "fox fox")], "item_id long, text string")
    hits = decontamination.with_benchmark_hits(docs, items).select("doc_id", F.explode("hits").alias("h")).collect()
    assert sorted((r.doc_id, r.h.item_id, r.h.errors) for r in hits) == [(1, 9, 0), (2, 9, 2), (3, 7, 0)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [4, 5, 6]


def test_matches_start_where_they_do_whatever_is_edited():
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    finder = decontamination.ItemFinder([(1, item)], 0.06)
    for text in (item.replace("two", "to"), item.replace("two", "twoo"), item.replace("twelve", "twelv")):
        assert finder.find("and " + text) == [(1, 1, 4)]


def test_a_second_block_of_items_is_searched_too(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 5)
    docs = spark.createDataFrame([(1, "alpha beta"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(n, w) for n, w in enumerate(["alpha", "gamma", "beta"])], "item_id long, text string")
    rows = decontamination.with_benchmark_hits(docs, items).collect()
    assert {r.doc_id: sorted(h.item_id for h in r.hits) for r in rows} == {1: [0, 2], 2: []}
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == 2


def test_short_benchmark_items_are_found_as_whole_words():
    items = [(1, "What is the capital of France?"), (2, "中国的首都是哪里？"), (3, "art"), (4, "?!")]
    finder = decontamination.ItemFinder(items, 0.05)
    assert finder.find("Quiz: what is the capital of\nFrance") == [(1, 0, 5)]
    assert finder.find("What is the capitol of France?") == [(1, 1, 0)]
    assert finder.find("What was the capitol of France?") == []
    assert finder.find("请问中国的首都是哪里？") == [(2, 0, 4)]
    assert finder.find("party start, cart?!") == [] and finder.find("party of art") == [(3, 0, 9)]


def test_licences_need_their_sentences_in_order(spark):
    bsd = next(sentences for name, sentences in licenses.RULES if name == "BSD-2-Clause")
    texts = ["A text.\nReleased under the MIT License.\nAll rights reserved.", ". ".join(bsd), ". ".join(bsd[::-1]),
             None, "", "LICENSED  under CC BY-NC 4.0!", "licensed under nothing"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(licenses.licences(F.col("text"))).collect()] == [
        ["MIT", "all-rights-reserved"], ["BSD-2-Clause"], [], [], [], ["CC-BY-NC-4.0"], []]


MIT_NOTICE = """Copyright (c) 2020 A. Writer
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_NOTICE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""


def stated_licences(spark, texts, *rules):
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    return [r[0] for r in df.select(licenses.licences(F.col("text"), *rules)).collect()]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", ";; ", "! ", "dnl ", "REM "])
def test_wrapped_notices_are_read_behind_comment_marks(spark, mark):
    texts = ["".join(mark + line for line in notice.splitlines(keepends=True))
             for notice in (MIT_NOTICE, BSD_NOTICE, GPL_NOTICE)]
    want = [["MIT"], ["BSD-2-Clause"], ["GPL-3.0-or-later"]]
    assert stated_licences(spark, texts) == want
    assert stated_licences(spark, [t.replace("\n", "\r\n") for t in texts]) == want


def test_statements_need_a_line_but_no_full_stop(spark):
    texts = ["A text\nReleased under the MIT License\nand more text", "Released under\nthe MIT License",
             "Released under\n\nthe MIT License", "It is not released under the MIT License",
             "Released under the MIT License or not"]
    assert stated_licences(spark, texts) == [["MIT"], ["MIT"], [], [], []]


def test_common_licences_have_rules(spark):
    names = """3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl2 = GPL_NOTICE.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
    lesser = gpl2.replace("General", "Lesser General").replace("version 2", "version 2.1")
    cases = [
        (BSD_NOTICE + names, ["BSD-3-Clause"]),
        (BSD_NOTICE + names + "\nAnother part:\n" + BSD_NOTICE, ["BSD-2-Clause", "BSD-3-Clause"]),
        (gpl2, ["GPL-2.0-or-later"]), (lesser, ["LGPL-2.1-or-later"]),
        (GPL_NOTICE.replace("General", "Affero General"), ["AGPL-3.0-or-later"]),
        ("it is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
         "version 2 as\npublished by the Free Software Foundation.", ["GPL-2.0-only"]),
        ("    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Terms.\n\n" + GPL_NOTICE, ["GPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ]
    assert stated_licences(spark, [text for text, _ in cases]) == [names for _, names in cases]


def test_short_statements_and_tags_are_read(spark):
    texts = ["// SPDX-License-Identifier: MIT\nint x;", "This project is licensed under the MIT License.", "The MIT License (MIT)",
             "# SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: Unknown-1.0"]
    assert stated_licences(spark, texts) == [["MIT"], ["MIT"], ["MIT"], ["GPL-3.0-or-later"], []]


def test_licence_rules_can_be_passed(spark):
    rules = [("House", ["For use in this house"]), ("Garden", ["For use in this house", "And in the * garden"])]
    texts = ["For use in this house.", "For use in this\nhouse. And in the big green\ngarden.", MIT_NOTICE]
    assert stated_licences(spark, texts, rules) == [["House"], ["Garden"], []]


def test_url_rules_and_mined_verdicts(spark):
    urls = ["http://A.Example.org/es/1", "https://example.org/en/12?x", "http://x.org/a", "http://notorg/a", None, "",
            "no scheme", "http://b.com/fr/1#t", "http://b.com/de/2", "http://shop.net/de/3", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][2:] == ("example.org/en/1", "block") and got[2][2:] == ("org/", "allow")
    assert got[3][2] is None and got[4] == got[5] == got[6] == ("", "", None, "allow")
    assert got[7][3] == "allow" and got[8][3] == "block" and got[9][2:] == (None, "block")
    assert got[10][:3] == ("org", "", None) and len(got) == len(urls)


def test_urls_that_share_many_words_are_mined_at_once(spark):
    shared = "/".join(f"part{chr(97 + i)}" for i in range(26)) + "/more/words/in/all"
    urls = [f"http://x.com/{('fr', 'de')[n % 2]}/{shared}/{n}" for n in range(100)]
    urls += [f"http://y.net/{word}/{shared}/7" for word in ("fr", "de", "other")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert got == {n: "allow" if n % 2 == 0 else "block" for n in range(100)} | {100: "allow", 101: "block", 102: "allow"}


def test_every_frequent_token_of_a_url_can_decide(spark):
    # Made-up URLs: eleven words tell more about the verdict than the last one, each missing in another URL.
    words = [f"word{chr(97 + i)}" for i in range(11)]
    urls = [f"http://x.com/fr/{n}" for n in range(100)]
    urls += [f"http://x.com/de/{'/'.join(w for i, w in enumerate(words) if i != n)}{'/sure' * (n % 5 == 0)}" for n in range(100)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://y.net/sure", "http://y.net/other"])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert (got[200], got[201]) == ("block", "allow")
