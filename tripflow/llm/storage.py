"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import shared_dir

ARROW_BATCH_BYTES = 8 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, however long single texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def new_table_path(spark: SparkSession) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{shared_dir(spark)}/tripflow/llm/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    The table cuts the lineage: what follows reads files, which outlive every executor, and
    nothing before them runs again.  Tables stay until the shared folder is emptied.
    """
    path = new_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
