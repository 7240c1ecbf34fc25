"""Salted joins equal plain joins, for every join type, with hot keys."""

from casegrid.operators.skew import hot_keys, hot_keys_by_column, salted_join


def test_salted_join_matches_plain_join(spark):
    big_rows = [(1, i) for i in range(300)] + [(k, i) for k in range(2, 40) for i in range(3)]
    big_rows += [(None, 1), (None, 2), (999, 1), (1, 5)]  # NULL keys, an unmatched key, a repeat
    big = spark.createDataFrame(big_rows, "k bigint, v bigint")
    other = spark.createDataFrame([(k, f"name{k}") for k in range(1, 40)], "k bigint, name string")
    assert hot_keys(big, "k", 0.05) == [1]
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(map(tuple, big.join(other, "k", how).collect()), key=repr)
        got = sorted(map(tuple, salted_join(big, other, "k", how, share=0.05, salts=7).collect()), key=repr)
        assert got == want, how


def test_hot_keys_by_column_keeps_types(spark):
    df = spark.createDataFrame([(1, "a")] * 50 + [(i, f"x{i}") for i in range(2, 60)], "a bigint, b string")
    hot = hot_keys_by_column(df, ["a", "b"], share=0.2)
    assert hot == {"a": [1], "b": ["a"]}
