"""Hand-built raw trip rows for boundary tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tripflow.sources.schemas import RAW_TRIP_SCHEMA

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def raw_trip(trip_id: int, **changes) -> dict:
    """A valid trip (vendor 2, 2020-06-01 10:00:00 for 600 s, 2 miles, fare 8, total 10,
    one passenger, card, street hail) with ``changes`` applied.

    ``seconds`` sets the duration; ``pickup`` (text) moves the start.
    """
    pickup = ts(changes.pop("pickup", "2020-06-01 10:00:00"))
    seconds = changes.pop("seconds", 600)
    row = {
        "trip_id": trip_id,
        "VendorID": 2,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "store_and_fwd_flag": "N",
        "RatecodeID": 1,
        "PULocationID": 74,
        "DOLocationID": 75,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 0.7,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 0.3,
        "total_amount": 10.0,
        "payment_type": 1,
        "trip_type": 1,
        "congestion_surcharge": 0.0,
    }
    row.update(changes)
    return row


def raw_frame(spark, rows: list[dict]):
    cols = [f.name for f in RAW_TRIP_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_TRIP_SCHEMA)
