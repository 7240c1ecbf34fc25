"""The hot-group-safe neighbour operator against a pandas brute force,
with one key holding most rows so that it is split across slices."""

import random

import pandas as pd

from casegrid.operators.sequence import neighbour_in_group


def brute(rows, direction):
    df = pd.DataFrame(rows, columns=["k", "t", "v"]).drop_duplicates()
    df = df.sort_values(["k", "t"], na_position="first")
    shift = 1 if direction == "previous" else -1
    df["n"] = df.groupby("k", dropna=False)["v"].shift(shift)
    return sorted((r.k, r.t, r.v, None if pd.isna(r.n) else r.n) for r in df.itertuples())


def test_neighbours_across_slices(spark):
    rnd = random.Random(3)
    rows = [("hot", i, f"s{i % 5}") for i in range(400)]
    rows += [(f"k{j}", i, f"s{(i + j) % 4}") for j in range(30) for i in range(rnd.randint(1, 6))]
    rows += rows[:40]  # repeated deliveries of the same positions
    df = spark.createDataFrame(rows, "k string, t bigint, v string")
    for direction in ("previous", "next"):
        for share in (0.01, 0.5, 1.1):  # some hot keys, only "hot", none
            out = neighbour_in_group(df, "k", ["t"], ["v"], direction=direction, prefix="n_",
                                     num_slices=6, drop_duplicate_positions=True, share=share)
            got = sorted((r.k, r.t, r.v, r.n_v) for r in out.collect())
            assert got == brute(rows, direction), (direction, share)


def test_null_order_values_come_first(spark):
    rows = [("a", None, "x"), ("a", 1, "y"), ("a", 2, "z"), (None, 1, "p"), (None, 2, "q")]
    df = spark.createDataFrame(rows, "k string, t bigint, v string")
    out = neighbour_in_group(df, "k", ["t"], ["v"], num_slices=3, prefix="p_")
    got = {(r.k, r.t): (r.p_v, r.p_is_none) for r in out.collect()}
    assert got[("a", None)] == (None, True)
    assert got[("a", 1)] == ("x", False)
    assert got[(None, 2)] == ("p", False)
