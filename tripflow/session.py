"""Session settings and shared locations that every job relies on."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Changes when jobs lay out their folders or streaming state differently, so that no release
# resumes state it can't read.
STATE_FORMAT = 2

_LOCAL_FALLBACK_KEY = "tripflow.localWorkDir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip timestamps are stored as UTC instants that mean the meter's local clock time, so
    calendar parts and durations must be computed in UTC to give clock-time answers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for written tables and streaming progress.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without that setting
    gets a fresh folder of its own; a cluster session must name one, because a folder on
    one machine's disk is invisible to the executors of the others.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            # Set on a running session: let DataFrame.checkpoint() use the same folder.
            sc.setCheckpointDir(conf_dir.rstrip("/") + "/checkpoints")
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local = spark.conf.get(_LOCAL_FALLBACK_KEY, None)
    if not local:
        local = tempfile.mkdtemp(prefix="tripflow-")
        spark.conf.set(_LOCAL_FALLBACK_KEY, local)
        sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def input_key(spark: SparkSession, path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix.  The
    path is completed by its own file system, so a full URI names the same input everywhere."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(fs.makeQualified(target).toString().encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one input folder, under the shared folder."""
    return f"{shared_dir(spark)}/tripflow/state-{STATE_FORMAT}/{job}/{input_key(spark, data_dir)}"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path`` with their sizes and times, without reading their content."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the files now at ``path``: it changes when any is added, removed or replaced."""
    files = F.xxhash64("path", "length", "modificationTime")
    count, mixed = _files(spark, path).agg(F.count("*"), F.bit_xor(files)).first()
    return f"{count}-{(mixed or 0) % (1 << 64):016x}"


def table_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files at ``path``."""
    return _files(spark, path).agg(F.sum("length")).first()[0] or 0


def _inputs_changed(spark: SparkSession, path: str, checkpoint: str) -> bool:
    """Whether a file that the stream of ``checkpoint`` has read from ``path`` is gone or was
    replaced since.  The file source logs each file with its time in the checkpoint."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/sources/0")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return False
    name = F.regexp_extract("path", "([^/]+)$", 1)
    read = spark.read.schema("path string, timestamp long").json(log.toString()).where("path is not null")
    read = read.select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("name"), "timestamp")
    now = _files(spark, path).select(name.alias("name"), F.unix_millis("modificationTime").alias("timestamp"))
    return not read.join(now, ["name", "timestamp"], "left_anti").isEmpty()


def stream_dir(spark: SparkSession, job: str, data_dir: str, source: str) -> str:
    """Folder for the output and the ``checkpoint`` of a streaming job that reads ``source``.

    The job resumes there as long as files are only added.  Once a file that it has read was
    replaced or removed, its earlier output no longer tells the truth, and it starts anew in
    the next folder."""
    base, number = job_dir(spark, job, data_dir), 0
    while _inputs_changed(spark, source, f"{base}/{number}/checkpoint"):
        number += 1
    return f"{base}/{number}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
