"""DataFrame operators: each takes source DataFrames and returns a lazy
DataFrame, so callers decide when and where results are written."""
