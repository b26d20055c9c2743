"""The three code tables that decode vendor, payment and trip type numbers to labels."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Meter providers by VendorID.  The second label has no trailing dot, as in the trip data.
VENDOR_CODES = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc"),
]

# Payment methods by payment_type.
PAYMENT_CODES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Trip kinds by trip_type.
TRIP_TYPE_CODES = [
    (1, "Street-hail"),
    (2, "Dispatch"),
]

VENDOR_LABELS = [label for _, label in VENDOR_CODES]
PAYMENT_LABELS = [label for _, label in PAYMENT_CODES]
TRIP_TYPE_LABELS = [label for _, label in TRIP_TYPE_CODES]

# Documented code lists of the raw feed, used by the code audit.
RATE_CODES = [1, 2, 3, 4, 5, 6]

# Weekday labels in dashboard order, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def code_table(spark: SparkSession, pairs: list[tuple[int, str]], label: str) -> DataFrame:
    """An ``(id bigint, <label> string)`` table built from literal pairs.

    The rows are literals expanded inside the JVM, so no Python worker is started to
    serialise them.
    """
    return spark.range(1).select(_literal_rows(tuple((int(i), str(v)) for i, v in pairs), label))


@lru_cache(maxsize=None)
def _literal_rows(pairs: tuple[tuple[int, str], ...], label: str):
    rows = [F.struct(F.lit(i).cast(T.LongType()).alias("id"), F.lit(v).alias(label)) for i, v in pairs]
    return F.inline(F.array(*rows))


def vendor_table(spark: SparkSession) -> DataFrame:
    return code_table(spark, VENDOR_CODES, "vendor")


def payment_table(spark: SparkSession) -> DataFrame:
    return code_table(spark, PAYMENT_CODES, "payment")


def trip_type_table(spark: SparkSession) -> DataFrame:
    return code_table(spark, TRIP_TYPE_CODES, "trip")
