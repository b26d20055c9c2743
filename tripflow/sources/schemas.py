"""Schemas of the trip feed, the staged and clean trip tables and the zone tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty trip columns in feed order, with their types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("lpep_pickup_datetime", T.TimestampType()),
    ("lpep_dropoff_datetime", T.TimestampType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.IntegerType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

STAGED_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Raw trip records as loaded: the record number first, then the feed columns.
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), True)] + list(STAGED_TRIP_SCHEMA.fields)
)
RAW_TRIP_COLUMNS = ["trip_id"] + TRIP_COLUMNS

# The decoded clean trip table: the interface between cleaning and every report.
CLEAN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendor", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("pu_year", T.IntegerType()),
        T.StructField("pu_month", T.IntegerType()),
        T.StructField("pu_date", T.StringType()),
        T.StructField("pu_day", T.StringType()),
        T.StructField("pu_hour", T.IntegerType()),
        T.StructField("pu_minute", T.IntegerType()),
        T.StructField("do_year", T.IntegerType()),
        T.StructField("do_month", T.IntegerType()),
        T.StructField("do_date", T.StringType()),
        T.StructField("do_day", T.StringType()),
        T.StructField("do_hour", T.IntegerType()),
        T.StructField("do_minute", T.IntegerType()),
        T.StructField("trip_dur_minute", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip", T.StringType()),
        T.StructField("payment", T.StringType()),
    ]
)
CLEAN_TRIP_COLUMNS = [f.name for f in CLEAN_TRIP_SCHEMA.fields]

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

ZONE_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("OBJECTID", T.IntegerType()),
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("Shape_Leng", T.DoubleType()),
        T.StructField("Shape_Area", T.DoubleType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

SELECTION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("vendors", T.ArrayType(T.StringType())),
        T.StructField("payments", T.ArrayType(T.StringType())),
        T.StructField("passenger_low", T.IntegerType()),
        T.StructField("passenger_high", T.IntegerType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]
)
