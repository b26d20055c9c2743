"""Joins: decoding numeric codes to labels and excluding rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.code_tables import (
    PAYMENT_CODES,
    TRIP_TYPE_CODES,
    VENDOR_CODES,
    code_table,
)

# A code table is broadcast to every task, so its size must stay small and known.
MAX_BROADCAST_CODES = 10_000


def decode(df: DataFrame, pairs: list[tuple[int, str]], key: str, label: str) -> DataFrame:
    """Inner join on ``key = id`` with a literal code table; adds ``label``, drops both keys.

    Rows whose code is NULL or unlisted are dropped, as an inner join does.  A table built
    from a Python list carries no size estimate for the planner, hence the explicit broadcast
    hint; a table of more than MAX_BROADCAST_CODES rows is joined by a shuffle instead.
    """
    codes = code_table(df.sparkSession, pairs, label)
    side = F.broadcast(codes) if len(pairs) <= MAX_BROADCAST_CODES else codes
    joined = df.join(side, df[key] == codes["id"], "inner")
    return joined.drop(df[key]).drop(codes["id"])


def decode_vendor(df: DataFrame) -> DataFrame:
    """``VendorID`` to ``vendor``."""
    return decode(df, VENDOR_CODES, "VendorID", "vendor")


def decode_payment(df: DataFrame) -> DataFrame:
    """``payment_type`` to ``payment``."""
    return decode(df, PAYMENT_CODES, "payment_type", "payment")


def decode_trip_type(df: DataFrame) -> DataFrame:
    """``trip_type`` to ``trip``."""
    return decode(df, TRIP_TYPE_CODES, "trip_type", "trip")


def anti_join_exclude(df: DataFrame, bad: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` match no row of ``bad`` (left anti equi-join).

    A NULL in any key never matches, so such a row is always kept.
    """
    return df.join(bad.select(*keys).distinct(), keys, "left_anti")
