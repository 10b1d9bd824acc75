"""The season-partitioned Parquet lake and the raw-table namespace.

Layout: ``<root>/<source>/<table>/season=<N>/part-*.parquet``. Writing one
season replaces exactly that season's folder, even with no rows; writing
several replaces the seasons present and keeps all others (dynamic partition
overwrite). Parquet has no transaction log, so a table being read is never
overwritten in place: derived copies go to new folders.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.operators.incremental import align_to_schema

PARTITION = "season"
T = TypeVar("T")


def run_concurrently(tasks: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions from a thread pool, so their jobs share
    the executors; the first failure is raised after all have finished."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]


def table_path(root: str, source: str, table: str) -> str:
    return f"{root.rstrip('/')}/{source}/{table}"


def lake_schema(df: DataFrame) -> StructType:
    """``df``'s schema with ``season`` as BIGINT, the type the lake reads it back as."""
    return StructType(
        [
            StructField(f.name, LongType(), True) if f.name == PARTITION else f
            for f in df.schema.fields
        ]
    )


def by_season_files(df: DataFrame) -> DataFrame:
    """Group rows by season before a partitioned write, so each season is
    written as a few files of the advisory size rather than one small file per
    task; adaptive execution splits a large season and merges small ones."""
    return df.hint("rebalance", PARTITION)


def replace_seasons(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by season, replacing only the seasons it holds."""
    (
        by_season_files(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def replace_season(df: DataFrame, path: str, season: int) -> None:
    """Replace one season's partition with ``df``'s rows of that season.

    Rows are written with a dynamic partition overwrite, which swaps the
    season's folder only when the job commits. A season with no rows has its
    folder overwritten directly with an empty file, so it is emptied rather
    than left as it was. Other seasons are untouched either way.
    """
    rows = df.filter(F.col(PARTITION) == F.lit(season))
    if rows.isEmpty():
        rows.drop(PARTITION).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={season}")
    else:
        replace_seasons(rows, path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every Parquet file under a table folder as one table, other files
    ignored, columns in ``schema``'s order and types (season as BIGINT)."""
    df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", "true")
        .parquet(path)
    )
    return align_to_schema(df, schema)


def lake_scan(
    spark: SparkSession,
    root: str,
    source: str,
    table: str,
    schema: StructType,
    season: int | None = None,
) -> DataFrame:
    """One lake table, optionally one season of it; the season filter prunes
    the partition folders, so other seasons are never listed or read."""
    df = read_table(spark, table_path(root, source, table), schema)
    if season is not None:
        df = df.filter(F.col(PARTITION) == F.lit(season))
    return df


def parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file under ``path`` (``path`` column), listed by the
    executors without reading file contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish a model: ``view`` registers a temporary view (staging and
    intermediate layers stay lazy); ``table`` rebuilds it in full as Parquet at
    ``path``, partitioned by season when it has that column, and returns the
    stored table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if PARTITION in df.columns:
            writer = by_season_files(df).write.mode("overwrite").partitionBy(PARTITION)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(path)
        return read_table(df.sparkSession, path, lake_schema(df))
    raise ValueError(f"unknown kind {kind!r}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back, so it is computed once and
    Spark knows its size when it plans the joins that read it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a stored table without rewriting the stored ones."""
    by_season_files(df).write.mode("append").partitionBy(PARTITION).parquet(path)


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def try_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise


def try_list_files(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return parquet_files(spark, path)
    except AnalysisException as error:
        if _is_missing(error):
            return None
        raise


def _register_stored(spark: SparkSession, qualified: str, location: str) -> None:
    """Make a table stored by an earlier run known to this session's catalog."""
    if spark.catalog.tableExists(qualified):
        return
    try:
        spark.catalog.createTable(qualified, path=location, source="parquet")
    except AnalysisException as error:
        if not _is_missing(error):  # nothing stored yet: the table starts empty
            raise


def load_raw_tables(
    spark: SparkSession,
    lake_root: str,
    namespace: str,
    namespace_location: str,
    tables: dict[str, tuple[str, StructType]],
) -> DataFrame:
    """Truncate-load raw tables from the lake into a namespace and report
    ``table_name, file_count, row_count`` per table.

    ``tables`` maps a table name to its lake source and schema. A table whose
    lake folder holds no Parquet file keeps its previous rows and reports 0 files.
    Tables are stored under ``namespace_location/<table>``, so a later run (or
    another session) finds and replaces the same folders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{namespace_location}'")

    def load(name: str) -> int:
        source, schema = tables[name]
        path = table_path(lake_root, source, name)
        files = try_list_files(spark, path)
        # One small job per table: the file count decides whether to load and is reported.
        file_count = files.count() if files is not None else 0
        qualified = f"{namespace}.{name}"
        location = f"{namespace_location.rstrip('/')}/{name}"
        if file_count > 0:
            loaded = read_table(spark, path, schema)
            loaded.write.mode("overwrite").option("path", location).saveAsTable(qualified)
        else:
            _register_stored(spark, qualified, location)
        return file_count

    names = list(tables)
    file_counts = dict(zip(names, run_concurrently([lambda n=name: load(n) for name in names])))
    report = None
    for name in names:
        qualified = f"{namespace}.{name}"
        if spark.catalog.tableExists(qualified):
            rows = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            rows = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        part = rows.select(
            F.lit(name).alias("table_name"),
            F.lit(file_counts[name]).cast("bigint").alias("file_count"),
            "row_count",
        )
        report = part if report is None else report.unionByName(part)
    return report
