"""Shared locations and session settings."""

from __future__ import annotations

from tripflow.session import input_key, job_dir, shared_dir, table_path, use_utc


def test_job_dir_is_keyed_by_input(spark):
    a = job_dir(spark, "clean_trips", "/data/a")
    b = job_dir(spark, "clean_trips", "/data/a/")
    c = job_dir(spark, "clean_trips", "/data/b")
    assert a == b and a != c
    assert a.endswith(f"/clean_trips/{input_key(spark, '/data/a')}")
    assert a == job_dir(spark, "clean_trips", "file:///data/a")
    assert a.startswith(shared_dir(spark))


def test_checkpoint_folder_is_available(spark):
    shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(10).checkpoint().count() == 10


def test_utc_and_table_paths(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert table_path("/x/y/", "trip_records") == "/x/y/trip_records.parquet"
