"""Readers for the Parquet tables of a data folder and the table sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import table_path


_TABLE_ENTRIES = ("part-", "_SUCCESS", "_temporary", "_spark_metadata", "_committed_", "_started_", ".")


def _holds_only_table_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is absent or holds nothing but files of an earlier table write
    (data parts, commit markers, hidden checksum files, ``name=value`` partition folders)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return True
    if not fs.getFileStatus(target).isDirectory():
        return False
    pending = [target]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = status.getPath().getName()
            if status.isDirectory() and "=" in name:
                pending.append(status.getPath())
            elif not name.startswith(_TABLE_ENTRIES):
                return False
    return True


def parquet_overwrite(
    df: DataFrame, path: str, partition_by: list[str] | None = None, only_given_parts: bool = False
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier table written there, or, with
    ``only_given_parts``, only those of its partitions that ``df`` has rows for.

    Only a folder that holds nothing but an earlier table's files is replaced; any other
    content at ``path`` stops the write, so a mistyped path never loses unrelated files.
    Timestamps are written as INT64 microseconds so later range filters on them reach the
    Parquet row-group statistics.  A rerun after a failed write replaces the partial
    output, leaving exactly one complete copy.
    """
    spark = df.sparkSession
    if not _holds_only_table_output(spark, path):
        raise FileExistsError(f"{path} holds files that are not a table output; not replacing it")
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_given_parts else "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records: the record number plus the twenty feed columns."""
    return read_table(spark, data_dir, "trip_records")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the delivered trip files: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "trip_feed_lines")


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard control states submitted for reports."""
    return read_table(spark, data_dir, "dash_selections")


def zone_lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes with borough and zone names."""
    return read_table(spark, data_dir, "zone_lookup")


def zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons in projected metres with their recorded attributes."""
    return read_table(spark, data_dir, "zone_shapes")
