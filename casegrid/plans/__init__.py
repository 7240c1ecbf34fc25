"""Warehouse pipelines: the two facts, the five dimension loads, the daily
run, staging, backfills and the job functions that run them over a folder of
source tables."""
