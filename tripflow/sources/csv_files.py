"""Reading trip CSV files and staging them as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.schemas import STAGED_TRIP_SCHEMA
from tripflow.sources.tables import parquet_overwrite

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def csv_glob_scan(spark: SparkSession, glob: str, schema: T.StructType | None = STAGED_TRIP_SCHEMA) -> DataFrame:
    """Every CSV file matching ``glob`` as one table, each file's header line skipped.

    With a schema (the default: the twenty trip columns) no inference pass over the data
    is made, the files are split across tasks by size, and columns are taken by position:
    extra trailing columns (such as a late-added fee column) are ignored and a value that
    does not parse becomes NULL.  Files whose headers may be reordered, repeated or dirty
    go through the line-validating feed staging instead.  ``schema=None`` infers types
    from the data, which costs an extra full read.
    """
    reader = spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(glob)


def stage_csv(spark: SparkSession, glob: str, path: str, schema: T.StructType | None = STAGED_TRIP_SCHEMA) -> DataFrame:
    """CSV files to a Parquet table at ``path`` (replaced), read back for later jobs."""
    parquet_overwrite(csv_glob_scan(spark, glob, schema), path)
    return spark.read.parquet(path)


def read_feed_files(spark: SparkSession, glob: str) -> DataFrame:
    """Delivered text files as ``file_name, line_no, line`` rows, for the feed validator.

    Files are read by Spark's text source in splits, so a large file is spread over many
    tasks.  A line's number is its place within its split (rows of a split are read in
    order and numbered consecutively) plus the line count of the file's earlier splits,
    taken from a small table with one row per split.  Carriage returns before line feeds
    are removed by the reader; a byte-order mark stays on the first line.
    """
    lines = spark.read.text(glob).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = lines.join(offsets, ["_path", "_block"])
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "line")
