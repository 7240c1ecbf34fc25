"""Column functions: edge cases and laws, checked against plain Python."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casegrid.functions import (
    empty_to_null, ensure_prefix, markdown_quote, phone_outcome, phone_value, render_prompt,
    reply_json,
)
from casegrid.functions.labels import STATUS_LABELS, canonical_label


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ensure_prefix_edge_cases(spark):
    got = one_col(spark, ["C-1", "1", "c-1", "", None, " C-1", "C-"], ensure_prefix)
    assert got == ["C-1", "C-1", "C-c-1", "C-", None, "C- C-1", "C-"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=1, max_size=8))
def test_ensure_prefix_laws(spark, values):
    once = one_col(spark, values, ensure_prefix)
    twice = one_col(spark, once, ensure_prefix)
    assert once == twice
    assert all(v.startswith("C-") for v in once)


def test_phone_outcomes(spark):
    # Made-up numbers for the test.
    raw = ["081200000001", "812000000004", "+62812", "62812", "", None, "0812-3",
           "8" * 20, " 0812", "0899 123", "0812٣", "09223372036854775807", "89223372036854775808"]
    out = one_col(spark, raw, phone_outcome)
    val = one_col(spark, raw, phone_value)
    assert out == ["kept", "kept", "no_prefix", "no_prefix", "no_prefix", "no_prefix", "invalid",
                   "invalid", "no_prefix", "invalid", "invalid", "kept", "invalid"]
    assert val[:2] == [81200000001, 812000000004]
    assert val[11] == 9223372036854775807
    assert all(v is None for i, v in enumerate(val) if out[i] != "kept")


def quote_reference(text):
    """textwrap.indent-like rule: '> ' at the start and after each newline
    that is not the last character."""
    if text is None:
        return None
    t = text.replace("•", "  *")
    out = "> "
    for i, ch in enumerate(t):
        out += ch
        if ch == "\n" and i != len(t) - 1:
            out += "> "
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab •\n\r€\t", max_size=12)), min_size=1, max_size=6))
def test_markdown_quote_matches_rule(spark, values):
    assert one_col(spark, values, markdown_quote) == [quote_reference(v) for v in values]


def test_markdown_quote_examples(spark):
    got = one_col(spark, ["", "a\nb\n", "• x", "\n"], markdown_quote)
    assert got == ["> ", "> a\n> b\n", ">   * x", "> \n"]


def test_empty_to_null_keeps_other_text(spark):
    got = one_col(spark, ["", " ", "a, \"b\"\n", None], empty_to_null)
    assert got == [None, " ", "a, \"b\"\n", None]


def test_render_prompt_keeps_text_verbatim(spark):
    got = one_col(spark, [" x\n", None], lambda c: render_prompt(c, "<<", ">>"))
    assert got == ["<< x\n>>", None]


def test_reply_json_round_trip(spark):
    df = spark.createDataFrame([("r\"1\n", "c,ü"), (None, None), ("x", None)], "reply string, complaint string")
    payloads = [r[0] for r in df.select(reply_json("reply", "complaint")).collect()]
    parsed = [json.loads(p) for p in payloads]
    assert parsed == [{"hasil": "r\"1\n", "complaint": "c,ü"}, {"hasil": None, "complaint": None},
                      {"hasil": "x", "complaint": None}]
    assert all(list(p) == ["hasil", "complaint"] for p in parsed)


def test_canonical_labels(spark):
    got = one_col(spark, ["verifikasi", "ON PROGRESS", "On  Progress", "selesai ", None],
                  lambda c: canonical_label(c, STATUS_LABELS))
    assert got == ["Verifikasi", "On Progress", None, None, None]


def test_phone_with_a_trailing_newline_is_invalid(spark):
    from pyspark.sql import functions as F

    from casegrid.functions.phones import phone_outcome
    rows = spark.createDataFrame([("0812",), ("0812\n",)], "p string").select(phone_outcome(F.col("p"))).collect()
    assert [r[0] for r in rows] == ["kept", "invalid"]
