"""CSV files, Parquet staging, and streaming jobs stopped and restarted part-way."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, raw_trip
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.reports import monthly_report
from tripflow.session import use_utc
from tripflow.sources.csv_files import csv_glob_scan, stage_csv
from tripflow.sources.schemas import TRIP_COLUMNS
from tripflow.sources.tables import read_trips
from tripflow.streaming.trips import clean_trip_stream, monthly_orders_stream, streaming_monthly_orders_job


def _rows(df):
    def norm(x):
        return round(x, 6) if isinstance(x, float) else x

    rows = (tuple(norm(x) for x in r) for r in df.collect())
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _write_csv(path: str, rows):
    with open(path, "w") as out:
        out.write(",".join(TRIP_COLUMNS) + "\n")
        for r in rows:
            vals = []
            for c in TRIP_COLUMNS:
                v = r[c]
                vals.append("" if v is None else v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else str(v))
            out.write(",".join(vals) + "\n")


def test_csv_glob_reads_only_the_year_and_stages(spark):
    use_utc(spark)
    folder = tempfile.mkdtemp(prefix="run-")
    months = {m: [raw_trip(m * 10 + i, pickup=f"2020-{m:02d}-0{i + 1} 08:00:00") for i in range(3)] for m in (1, 2, 3)}
    for m, rows in months.items():
        _write_csv(os.path.join(folder, f"cab_trips_2020-{m:02d}.csv"), rows)
    _write_csv(os.path.join(folder, "cab_trips_2019-12.csv"), [raw_trip(99, pickup="2019-12-05 08:00:00")])
    df = csv_glob_scan(spark, os.path.join(folder, "*2020*.csv"))
    assert df.count() == 9
    assert df.where(F.year("lpep_pickup_datetime") != 2020).count() == 0
    assert dict(df.dtypes)["lpep_pickup_datetime"] == "timestamp"
    target = os.path.join(folder, "staged")
    first = stage_csv(spark, os.path.join(folder, "*2020-0[12]*.csv"), target)
    assert first.count() == 6
    second = stage_csv(spark, os.path.join(folder, "*2020-03*.csv"), target)
    assert second.count() == 3
    assert spark.read.parquet(target).count() == 3


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, one folder write each, in order."""
    names = []
    chunked = df.withColumn("_part", F.pmod(F.col("trip_id"), F.lit(parts)))
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        chunked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _land(staging_dirs: list[str], source: str):
    """Move each written chunk's data file into the source folder, as files arrive."""
    os.makedirs(source, exist_ok=True)
    for d in staging_dirs:
        for f in os.listdir(d):
            if f.startswith("part-"):
                os.rename(os.path.join(d, f), os.path.join(source, os.path.basename(d) + ".parquet"))


def test_clean_stream_restarts_without_loss_or_repeats(spark, sf_dir):
    use_utc(spark)
    work = tempfile.mkdtemp(prefix="run-")
    raw = read_trips(spark, sf_dir)
    chunks = _split_into_files(raw, os.path.join(work, "chunks"), 4)
    source = os.path.join(work, "source")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _land(chunks[:2], source)
    partial = clean_trip_stream(spark, source, out, ckpt)
    assert 0 < partial.count() < clean_trips(raw).count()
    _land(chunks[2:], source)
    clean_trip_stream(spark, source, out, ckpt)
    final = clean_trip_stream(spark, source, out, ckpt)
    assert _rows(final) == _rows(clean_trips(raw))


def test_monthly_stream_keeps_totals_across_restarts(spark, sf_dir):
    use_utc(spark)
    work = tempfile.mkdtemp(prefix="run-")
    raw = read_trips(spark, sf_dir)
    chunks = _split_into_files(raw, os.path.join(work, "chunks"), 3)
    source = os.path.join(work, "source")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i in range(3):
        _land(chunks[i : i + 1], source)
        got = monthly_orders_stream(spark, source, out, ckpt)
    assert _rows(got) == _rows(monthly_report(clean_trips(raw)))


@pytest.mark.parametrize("late_first", [True, False])
def test_clean_stream_cleans_late_records_like_any_other(spark, late_first):
    use_utc(spark)
    work = tempfile.mkdtemp(prefix="run-")
    early = raw_frame(spark, [raw_trip(1, pickup="2020-01-05 09:00:00"), raw_trip(2, pickup="2020-01-06 09:00:00")])
    late = raw_frame(spark, [raw_trip(3, pickup="2020-03-05 09:00:00")])
    order = [late, early] if late_first else [early, late]
    source = os.path.join(work, "source")
    for i, df in enumerate(order):
        d = os.path.join(work, f"c{i}")
        df.coalesce(1).write.parquet(d)
        _land([d], source)
        got = clean_trip_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    assert sorted(r.pu_month for r in got.collect()) == [1, 1, 3]


def test_overwrite_replaces_only_an_earlier_table(spark):
    from tripflow.sources.tables import parquet_overwrite

    folder = tempfile.mkdtemp(prefix="run-")
    table = os.path.join(folder, "table")
    parquet_overwrite(spark.range(5), table)
    parquet_overwrite(spark.range(3), table)
    assert spark.read.parquet(table).count() == 3
    other = os.path.join(folder, "notes")
    os.makedirs(other)
    with open(os.path.join(other, "readme.txt"), "w") as out:
        out.write("not a table")
    with pytest.raises(FileExistsError):
        parquet_overwrite(spark.range(3), other)
    assert os.path.exists(os.path.join(other, "readme.txt"))


def test_clean_table_partitioned_by_month_reads_back_whole(spark, sf_dir):
    from tripflow.plans.cleaning import write_clean_trips

    use_utc(spark)
    clean = clean_trips(read_trips(spark, sf_dir))
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "clean")
    back = write_clean_trips(clean, path, partition_by=["pu_year", "pu_month"])
    assert back.columns == clean.columns
    assert _rows(back) == _rows(clean)
    assert any(name.startswith("pu_year=") for name in os.listdir(path))


def test_selection_stream_with_lateness_drops_requests_behind_the_watermark(spark):
    from datetime import datetime, timezone

    from tripflow.sources.schemas import SELECTION_SCHEMA
    from tripflow.streaming.selections import selection_report_stream, write_selection_answers

    use_utc(spark)
    work = tempfile.mkdtemp(prefix="run-")
    clean = clean_trips(raw_frame(spark, [raw_trip(1), raw_trip(2, passenger_count=2)]))
    answers = write_selection_answers(clean, os.path.join(work, "answers"))
    vendors = ["VeriFone Inc"]

    def request(rid, day):
        return (rid, datetime(2021, 1, day, tzinfo=timezone.utc), vendors, None, 1, 2, None, None)

    source = os.path.join(work, "source")
    args = (answers, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    # Made-up requests: the second delivery holds one request from long before the first.
    for i, rows in enumerate([[request(1, 20), request(2, 21)], [request(3, 2), request(2, 21)]]):
        d = os.path.join(work, f"d{i}")
        spark.createDataFrame(rows, SELECTION_SCHEMA).coalesce(1).write.parquet(d)
        _land([d], source)
        got = selection_report_stream(spark, *args, lateness="7 days")
    assert sorted(r.request_id for r in got.collect()) == [1, 2]


def test_csv_scan_can_infer_types(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write_csv(os.path.join(folder, "cab_trips_2020-05.csv"), [raw_trip(1, pickup="2020-05-01 08:00:00")])
    df = csv_glob_scan(spark, os.path.join(folder, "*2020*.csv"), schema=None)
    types = dict(df.dtypes)
    assert types["VendorID"] == "int" and types["fare_amount"] == "double"
    assert df.count() == 1


def test_csv_scan_ignores_an_extra_trailing_column(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "cab_trips_2020-12.csv")
    _write_csv(path, [raw_trip(1, pickup="2020-12-01 08:00:00")])
    with open(path) as src:
        header, row = src.read().splitlines()
    with open(path, "w") as out:
        out.write(header + ",airport_fee\n" + row + ",\n")
    df = csv_glob_scan(spark, os.path.join(folder, "*2020*.csv"))
    got = df.first()
    assert df.count() == 1 and got.VendorID == 2 and got.congestion_surcharge == 0.0


def test_month_partitioned_clean_table_prunes_months(spark, sf_dir):
    import contextlib
    import io

    from tripflow.plans.cleaning import clean_trips_by_month_job

    table = clean_trips_by_month_job(spark, sf_dir)
    assert _rows(table) == _rows(clean_trips(read_trips(spark, sf_dir)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        table.where((F.col("pu_year") == 2020) & (F.col("pu_month") == 3)).explain("formatted")
    assert "PartitionFilters: [isnotnull(pu_year" in out.getvalue()


def test_streams_start_anew_when_a_file_was_replaced_but_not_when_files_are_added(spark):
    from tripflow.streaming.trips import streaming_clean_trips_job

    work = tempfile.mkdtemp(prefix="run-")
    table = os.path.join(work, "trip_records.parquet")

    def deliver(name, *ids):
        chunk = tempfile.mkdtemp(prefix="chunk-", dir=work)
        raw_frame(spark, [raw_trip(i, trip_distance=float(i)) for i in ids]).coalesce(1).write.mode("overwrite").parquet(chunk)
        part = [f for f in os.listdir(chunk) if f.startswith("part-")][0]
        os.makedirs(table, exist_ok=True)
        os.replace(os.path.join(chunk, part), os.path.join(table, name))

    def result():
        got = streaming_clean_trips_job(spark, work)
        return sorted(r.trip_distance for r in got.collect()), os.path.dirname(got.inputFiles()[0])

    deliver("a b+1.parquet", 1, 2)
    first, folder = result()
    deliver("c.parquet", 3)
    second, same = result()
    assert (first, second) == ([1, 2], [1, 2, 3]) and folder == same
    deliver("a b+1.parquet", 4)
    third, other = result()
    assert third == [3, 4] and other != folder


def test_stream_jobs_read_many_small_files_in_one_batch(spark, sf_dir, tmp_path):
    from tripflow.session import stream_dir

    trips = f"{tmp_path}/trip_records.parquet"
    spark.read.parquet(f"{sf_dir}/trip_records.parquet").repartition(5).write.parquet(trips)
    got = streaming_monthly_orders_job(spark, str(tmp_path)).count()
    batches = os.listdir(f"{stream_dir(spark, 'streaming_monthly_orders', str(tmp_path), trips)}/checkpoint/commits")
    assert got > 0 and [x for x in batches if x.isdigit()] == ["0"]
