"""Reading the operational sources.

Sources come either from Parquet (one ``<name>.parquet`` per table under a
root folder, which is also how :func:`land_sources` writes them) or from the
operational database over JDBC. Either way each table is read with its
declared schema, so a drifted column type fails fast instead of propagating.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.sources.schemas import OPERATIONAL_TABLES, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str,
                names: Iterable[str] = OPERATIONAL_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def read_jdbc_table(spark: SparkSession, url: str, name: str, *,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None,
                    query: str | None = None, predicates: list[str] | None = None) -> DataFrame:
    """A table (or pass-through query) from the operational database.

    Large tables should be read in parallel slices: give a numeric
    ``partition_column`` (e.g. ``id`` of the step log) with its bounds, or
    ``predicates``, one for each slice. Timestamps are kept zone-less, and the
    result is cast to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if predicates is not None:
        return conform(reader.jdbc(url, name, predicates=predicates), SOURCE_SCHEMAS[name])
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", name)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if query is None and name in SOURCE_SCHEMAS:
        df = conform(df, SOURCE_SCHEMAS[name])
    return df


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Column names are matched ignoring case, as databases often report them in
    upper case.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(by_lower[name.lower()]).cast(typ).alias(name))
    return df.select(*cols)


def hash_slices(hashed: str, slices: int) -> list[str]:
    """SQL conditions that put every row into just one slice, by the remainder
    of an integer expression. Rows where it is NULL are in the first slice."""
    rest = f"COALESCE(MOD(MOD({hashed}, {slices}) + {slices}, {slices}), 0)"
    return [f"{rest} = {i}" for i in range(slices)]


# Numeric column each source is sliced on for parallel JDBC reads. Complaint
# ids are strings and one user files many complaints, so complaints are sliced
# by a hash of their id. Categories are a small fixed list read in one piece.
JDBC_SLICE_COLUMNS = {
    "complaint_processes": "id",
    "users": "id",
    "admins": "id",
    "news": "id",
    "categories": None,
}


def read_jdbc_sources(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                      slices: int = 64, session_init: str | None = None,
                      id_hash: str = "CRC32(id)") -> dict[str, DataFrame]:
    """The six operational tables over JDBC, each read in ``slices`` parallel
    range slices of its numeric slice column (bounds from one small
    ``min``/``max`` query per table). Complaints are sliced by ``id_hash``, an
    integer hash of their id in the database's own SQL.

    Slices are separate connections, so they see one state only if the
    database is asked for one: pass ``session_init`` (run on every
    connection), e.g. a statement that pins reads to a snapshot, or read from
    a replica frozen for the run. Land the result once per run
    (``plans.daily.land_sources``) and read the landed copy afterwards.
    """
    props = dict(properties or {})
    if session_init:
        props["sessionInitStatement"] = session_init
    out = {}
    for name in OPERATIONAL_TABLES:
        if name == "complaints":
            out[name] = read_jdbc_table(spark, url, name, predicates=hash_slices(id_hash, slices), properties=props)
            continue
        column = JDBC_SLICE_COLUMNS[name]
        if column is None:
            out[name] = read_jdbc_table(spark, url, name, properties=props)
            continue
        bounds = read_jdbc_table(spark, url, name, properties=props,
                                 query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}").first()
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            out[name] = read_jdbc_table(spark, url, name, properties=props)
            continue
        out[name] = read_jdbc_table(spark, url, name, partition_column=column, lower_bound=int(lo),
                                    upper_bound=int(hi) + 1, num_partitions=slices, properties=props)
    return out
