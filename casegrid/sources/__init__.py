"""Schemas, readers and writers: operational sources (Parquet or JDBC), the
staged CSV files of a run, and the fact and dimension tables of the warehouse."""
