"""The cleaning rules as named predicates, shared by the cleaner and the audits.

A rule is a ``Column`` over the raw trip columns, so the same expression drives the clean
table, the stage-by-stage funnel and the rule counts; they cannot drift apart.  A
predicate that evaluates to NULL drops the row, as a SQL ``WHERE`` does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import trip_columns as tc
from tripflow.sources.code_tables import PAYMENT_CODES, TRIP_TYPE_CODES, VENDOR_CODES

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning job; the defaults are the fixed service rules.

    The rules are immutable, so each expression is built once and reused: a ``Column`` is
    a plain expression tree, independent of any session or DataFrame.
    """

    year: int = 2020
    min_fare: float = 2.5
    long_trip_miles: float = 40.0
    fare_base: float = 2.5
    fare_step_miles: float = 0.2
    fare_step_rate: float = 0.5
    min_passengers: int = 1
    max_passengers: int = 4
    min_minutes: float = 1.0
    slow_mph: float = 3.0
    fast_mph: float = 100.0

    @property
    def passengers(self) -> tuple[int, int]:
        """The smallest and largest passenger count of clean trips."""
        return self.min_passengers, self.max_passengers

    # Raw expressions the rules are written over.
    @lru_cache(maxsize=None)
    def fare(self) -> Column:
        return tc.repair_sign("fare_amount")

    @lru_cache(maxsize=None)
    def total(self) -> Column:
        return tc.repair_sign("total_amount")

    @lru_cache(maxsize=None)
    def minutes(self) -> Column:
        return tc.trip_minutes(PICKUP, DROPOFF)

    @lru_cache(maxsize=None)
    def expected_fare(self) -> Column:
        return tc.metered_fare(
            "trip_distance", self.fare_base, self.fare_step_miles, self.fare_step_rate
        )

    @lru_cache(maxsize=None)
    def velocity(self) -> Column:
        return tc.average_velocity("trip_distance", self.minutes())

    # Keep-predicates, one per cleaning stage, in order.
    @lru_cache(maxsize=None)
    def vendor_present(self) -> Column:
        return F.col("VendorID").isNotNull()

    @lru_cache(maxsize=None)
    def dropoff_in_year(self) -> Column:
        return tc.in_year(DROPOFF, self.year)

    @lru_cache(maxsize=None)
    def fare_at_least_minimum(self) -> Column:
        return self.fare() >= F.lit(self.min_fare)

    @lru_cache(maxsize=None)
    def positive_distance(self) -> Column:
        return F.col("trip_distance") > F.lit(0.0)

    @lru_cache(maxsize=None)
    def underpriced(self) -> Column:
        """Longer than the threshold and charged below the metered fare, whatever the total."""
        fare = self.fare()
        return (
            (fare > F.lit(0.0))
            & (F.col("trip_distance") > F.lit(self.long_trip_miles))
            & (fare < self.expected_fare())
        )

    @lru_cache(maxsize=None)
    def not_underpriced(self) -> Column:
        """Drops an underpriced trip only when its total is known.

        Equal to a left anti join on ``(trip_distance, fare_amount, total_amount)`` with
        the underpriced rows: a NULL key never matches, so such a row survives.
        """
        removed = (
            self.underpriced()
            & F.col("trip_distance").isNotNull()
            & self.fare().isNotNull()
            & self.total().isNotNull()
        )
        return ~F.coalesce(removed, F.lit(False))

    @lru_cache(maxsize=None)
    def passenger_range(self) -> Column:
        return F.col("passenger_count").between(self.min_passengers, self.max_passengers)

    @lru_cache(maxsize=None)
    def minimum_duration(self) -> Column:
        return self.minutes() >= F.lit(self.min_minutes)

    @lru_cache(maxsize=None)
    def known_codes(self) -> Column:
        """Codes the decode joins can resolve; the inner joins drop every other row."""
        return (
            F.col("VendorID").isin([i for i, _ in VENDOR_CODES])
            & F.col("payment_type").isin([i for i, _ in PAYMENT_CODES])
            & F.col("trip_type").isin([i for i, _ in TRIP_TYPE_CODES])
        )

    @lru_cache(maxsize=None)
    def stages(self) -> list[tuple[int, str, Column]]:
        """The cumulative cleaning stages: ``(stage, name, keep-predicate)``."""
        return [
            (1, "vendor_present", self.vendor_present()),
            (2, "dropoff_in_year", self.dropoff_in_year()),
            (3, "minimum_fare", self.fare_at_least_minimum()),
            (4, "positive_distance", self.positive_distance()),
            (5, "not_underpriced", self.not_underpriced()),
            (6, "passenger_range", self.passenger_range()),
            (7, "minimum_duration", self.minimum_duration()),
            (8, "known_codes", self.known_codes()),
        ]

    @lru_cache(maxsize=None)
    def kept_after(self, stage: int) -> Column:
        """Rows that survive stages 1 to ``stage``; stage 0 keeps everything."""
        preds = [p for s, _, p in self.stages() if s <= stage]
        return reduce(lambda a, b: a & b, preds, F.lit(True))

    @lru_cache(maxsize=None)
    def audit_rules(self) -> list[tuple[str, int, Column]]:
        """Audit rules: ``(rule, stage it is measured after, breaking-predicate)``."""
        return [
            ("null_vendor", 0, F.col("VendorID").isNull()),
            ("dropoff_before_year", 1, F.col(DROPOFF) < tc.year_start(self.year)),
            ("dropoff_after_year", 1, F.col(DROPOFF) >= tc.year_start(self.year + 1)),
            ("pickup_prior_year", 2, tc.in_year(PICKUP, self.year - 1)),
            (
                "negative_charges",
                2,
                (F.col("fare_amount") < F.lit(0.0)) & (F.col("total_amount") < F.lit(0.0)),
            ),
            ("nonpositive_distance", 3, F.col("trip_distance") <= F.lit(0.0)),
            ("underpriced_long_trip", 4, self.underpriced()),
            (
                "bad_passenger_count",
                5,
                (F.col("passenger_count") == F.lit(0))
                | (F.col("passenger_count") > F.lit(self.max_passengers)),
            ),
            ("sub_minute", 6, self.minutes() < F.lit(self.min_minutes)),
            ("too_fast", 7, self.velocity() > F.lit(self.fast_mph)),
        ]


DEFAULT_RULES = CleaningRules()
