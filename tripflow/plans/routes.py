"""What trips on the same route tell about each other: rides that could be shared, trips that
stand out, trips that can't have happened, and how long a trip will take.

A route is a pair of pickup and drop-off zone, direction included.  A few routes hold a large part
of all trips, so every step either adds trips up before it brings a route together or cuts the
route into stretches of time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.aggregates import exact_quantiles
from tripflow.operators.outlines import METRES_PER_MILE, outline_gaps
from tripflow.operators.rules import DEFAULT_RULES, PICKUP, CleaningRules
from tripflow.plans.cleaning import CLEAN_TRIPS_WITH_ID_SQL, RAW_TRIPS_PREPARED_SQL, clean_trips, kept_after_sql, parse_timestamps
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips, zone_scan

ROUTE = ["PULocationID", "DOLocationID"]


# Shared rides -------------------------------------------------------------------------------


def shareable_trips(raw: DataFrame, seconds: int = 300, seats: int = 4, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean trips of every route, and how many could have shared a cab with another one:
    ``PULocationID, DOLocationID, trips, shareable``.

    Two trips could share if they start at most ``seconds`` apart and fit in ``seats`` together.
    Trips that start at the same moment with as many passengers are counted first.  Each route is
    then cut into stretches of time, and only trips near an edge are looked at in both."""
    trips = parse_timestamps(raw).where(rules.kept_after(8)).dropDuplicates(["trip_id"])
    moments = trips.groupBy(*ROUTE, F.unix_micros(PICKUP).alias("at"), "passenger_count").agg(F.count("*").alias("n"))
    reach = seconds * 1_000_000
    stretch = 12 * max(1, reach)
    first, last = (F.floor((F.col("at") + x) / stretch) for x in (-reach, reach))
    seen = moments.select("*", F.explode(F.sequence(first, last)).alias("stretch"))

    near = Window.partitionBy(*ROUTE, "stretch").orderBy("at").rangeBetween(-reach, reach)
    party = F.col("passenger_count")
    # How many trips nearby carry at most 0, 1, 2, ... passengers; each trip finds itself, too.
    nearby = F.array(*[F.coalesce(F.sum(F.when(party <= k, F.col("n"))).over(near), F.lit(0)) for k in range(seats)])
    others = F.get(nearby, F.lit(seats) - party) - F.when(2 * party <= seats, 1).otherwise(0)
    own = seen.withColumn("others", others).where(F.col("stretch") == F.floor(F.col("at") / stretch))
    return own.groupBy(*ROUTE).agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(F.col("others") > 0, F.col("n"))), F.lit(0)).alias("shareable")
    )


# Trips that stand out -----------------------------------------------------------------------

COMPARED = ("trip_dur_minute", "trip_distance", "fare_amount")


def unusual_route_trips(clean: DataFrame, compared: Sequence[str] = COMPARED, spread: float = 3.0) -> DataFrame:
    """Trips with a value far from those of their route: ``trip_id``, zones, the ``compared`` columns
    and ``unusual``, the names of those that lie out.

    A value lies out if it is more than ``spread`` times the distance between the quartiles below
    the first or above the third.  Quartiles come from counts per distinct value, which merge, so
    a crowded route isn't gathered.  ``clean`` needs ``trip_id``; repeated records are one trip."""
    quartiles = [x.alias(f"{name}_{q}") for name in compared for q, x in zip(("q1", "q3"), exact_quantiles(name, (0.25, 0.75)))]
    limits = clean.dropDuplicates(["trip_id"]).groupBy(*ROUTE).agg(*quartiles)

    def lies_out(name: str) -> Column:
        q1, q3 = F.col(f"{name}_q1"), F.col(f"{name}_q3")
        margin = spread * (q3 - q1)
        return (F.col(name) < q1 - margin) | (F.col(name) > q3 + margin)

    found = F.array_compact(F.array(*[F.when(lies_out(name), F.lit(name)) for name in compared]))
    listed = clean.join(limits, ROUTE).select("trip_id", *ROUTE, *compared, found.alias("unusual"))
    return listed.where(F.size("unusual") > 0).dropDuplicates(["trip_id"])


# Trips that can't have happened -------------------------------------------------------------


def impossibly_short_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips metered shorter than the straight line between their zones: ``trip_id``, zones,
    ``trip_distance`` and ``gap_miles``, the shortest way between any two points of the zones.

    Only routes whose shortest trip is below the distance of one pair of corners can hold such a
    trip, and only their gaps are worked out, once for both directions.  Trips within a zone and
    those with a zone without outline are never listed; repeated records are repeated."""
    low, high = F.least(*ROUTE), F.greatest(*ROUTE)
    shortest = F.min("trip_distance") * METRES_PER_MILE
    routes = clean.where(low < high).groupBy(low.alias("low"), high.alias("high")).agg(shortest.alias("shortest"))
    outlines = zones.groupBy("LocationID").agg(F.flatten(F.collect_list("geometry")).alias("outline"))
    for end in ("low", "high"):
        routes = routes.join(outlines.select(F.col("LocationID").alias(end), F.col("outline").alias(f"{end}_outline")), end)

    def corner(end: str) -> Column:
        return F.get(F.get(F.get(f"{end}_outline", F.lit(0)), F.lit(0)), F.lit(0))

    a, b = corner("low"), corner("high")
    apart = F.hypot(a["x"] - b["x"], a["y"] - b["y"])
    gaps = outline_gaps(routes.where(F.coalesce(F.col("shortest") < apart, F.lit(True))), "low", "high")
    gaps = gaps.where(F.col("gap") > 0).select("low", "high", (F.col("gap") / METRES_PER_MILE).alias("gap_miles"))
    trips = clean.select("trip_id", *ROUTE, "trip_distance", low.alias("low"), high.alias("high")).join(gaps, ["low", "high"])
    return trips.where(F.col("trip_distance") < F.col("gap_miles")).drop("low", "high")


# Trip times ---------------------------------------------------------------------------------

PRIOR_TRIPS = 20.0  # weight of "as usual" against what a route's or an hour's own trips say
_BANDS = (-80, 160)  # of distance: from a thousandth of a mile to a million miles


def _distance_band() -> Column:
    """Bands whose ends lie 9% apart, so short and long trips are told apart equally well."""
    band = F.round(8 * F.log2("trip_distance")).cast("int")
    return F.greatest(F.lit(_BANDS[0]), F.least(F.lit(_BANDS[1]), band))


def _usual_minutes(past: DataFrame) -> DataFrame:
    """The median minutes of every distance band; a band without trips has those of the next
    shorter one, or else of the next longer."""
    known = past.groupBy("band").agg(exact_quantiles("trip_dur_minute", (0.5,))[0].alias("minutes"))
    grid = past.sparkSession.range(_BANDS[0], _BANDS[1] + 1).select(F.col("id").cast("int").alias("band"))
    shorter = Window.partitionBy(F.lit(0)).orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.partitionBy(F.lit(0)).orderBy("band").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.last("minutes", True).over(shorter), F.first("minutes", True).over(longer))
    return grid.join(known, "band", "left").select("band", filled.alias("usual"))


def trip_time_prediction(clean: DataFrame, first: date = date(2020, 12, 1), last: date = date(2020, 12, 31)) -> DataFrame:
    """Expected and actual minutes of the trips that start from ``first`` to ``last``:
    ``trip_id, predicted_minutes, actual_minutes``.

    A trip is expected to take the usual time for its distance, times how much longer trips take
    on its route and at its hour of the week.  All three are medians over the trips before
    ``first`` and nothing else, so one night-long meter run doesn't matter.  Routes and hours
    with few trips lean to the usual time.  Without earlier trips the expectation is 0.
    ``clean`` needs ``trip_id``; repeated records are one trip."""
    trips = clean.withColumn("band", _distance_band())
    past = trips.where(F.col("pu_date") < str(first))
    usual = _usual_minutes(past)
    # Rounded, so that there are few distinct values to count.
    compared = past.join(usual, "band").withColumn("ratio", F.round(F.col("trip_dur_minute") / F.col("usual"), 2))

    def factor(keys: list[str], name: str) -> DataFrame:
        own = compared.groupBy(*keys).agg(exact_quantiles("ratio", (0.5,))[0].alias("median"), F.count("*").alias("n"))
        return own.select(*keys, ((F.col("n") * F.col("median") + PRIOR_TRIPS) / (F.col("n") + PRIOR_TRIPS)).alias(name))

    asked = trips.where(F.col("pu_date").between(str(first), str(last))).dropDuplicates(["trip_id"])
    week = ["pu_day", "pu_hour"]
    asked = asked.join(usual, "band", "left").join(factor(ROUTE, "route"), ROUTE, "left").join(factor(week, "week"), week, "left")
    predicted = F.coalesce("usual", F.lit(0.0)) * F.coalesce("route", F.lit(1.0)) * F.coalesce("week", F.lit(1.0))
    return asked.select("trip_id", predicted.alias("predicted_minutes"), F.col("trip_dur_minute").alias("actual_minutes"))


# Jobs over a data folder --------------------------------------------------------------------


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_trips(read_trips(spark, data_dir), keep=["trip_id"])


def shareable_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shareable_trips(read_trips(spark, data_dir))


def unusual_route_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_route_trips(_clean(spark, data_dir))


def impossibly_short_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impossibly_short_trips(_clean(spark, data_dir), zone_scan(spark, data_dir))


def trip_time_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_time_prediction(_clean(spark, data_dir))


# Reference SQL (DuckDB): every pair of trips on a route is compared.
SHAREABLE_TRIPS_SQL = f"""
WITH trips AS (
  SELECT DISTINCT ON (trip_id) trip_id, PULocationID, DOLocationID, epoch_us(pu_ts) AS moment, passenger_count AS party
  FROM ({RAW_TRIPS_PREPARED_SQL}) r WHERE {kept_after_sql(8)}
), shared AS (
  SELECT DISTINCT a.trip_id FROM trips a JOIN trips b USING (PULocationID, DOLocationID)
  WHERE a.trip_id <> b.trip_id AND abs(a.moment - b.moment) <= 300000000 AND a.party + b.party <= 4
)
SELECT PULocationID, DOLocationID, count(*) AS trips, count(shared.trip_id) AS shareable
FROM trips LEFT JOIN shared USING (trip_id) GROUP BY ALL
"""

UNUSUAL_ROUTE_TRIPS_SQL = f"""
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c),
limits AS (
  SELECT PULocationID, DOLocationID,
         {", ".join(f"quantile_disc({x}, 0.25) AS {x}_q1, quantile_disc({x}, 0.75) AS {x}_q3" for x in COMPARED)}
  FROM trips GROUP BY ALL
), marked AS (
  SELECT trip_id, PULocationID, DOLocationID, {", ".join(COMPARED)},
         list_filter([{", ".join(
             f"CASE WHEN {x} < {x}_q1 - 3 * ({x}_q3 - {x}_q1) OR {x} > {x}_q3 + 3 * ({x}_q3 - {x}_q1) THEN '{x}' END"
             for x in COMPARED)}], lambda name: name IS NOT NULL) AS unusual
  FROM trips JOIN limits USING (PULocationID, DOLocationID)
)
SELECT * FROM marked WHERE len(unusual) > 0
"""
