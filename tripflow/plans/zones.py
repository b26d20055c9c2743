"""Zone map layer, zone-level demand and the consistency checks of the zone tables.

Trip-side work is aggregated to one row per zone (or zone pair) before it meets the zone
tables, so the joins handle at most a few tens of thousands of rows whatever the trip
volume; the zone tables themselves have one row per zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.lambert import ZONE_GRID, LambertConformalConic, reproject_geometry
from tripflow.operators.aggregates import income_of
from tripflow.plans.cleaning import CLEAN_TRIPS_WITH_ID_SQL, clean_trips
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips, zone_lookup_scan, zone_scan


def reproject_zones(zones: DataFrame, projection: LambertConformalConic = ZONE_GRID) -> DataFrame:
    """The zone table with every vertex converted to longitude (x) and latitude (y)."""
    return zones.withColumn("geometry", reproject_geometry(F.col("geometry"), projection))


def zone_area_layer(zones: DataFrame, projection: LambertConformalConic = ZONE_GRID) -> DataFrame:
    """One row per zone feature with its polygons in longitude and latitude."""
    return reproject_zones(zones, projection).select("OBJECTID", "LocationID", "Shape_Area", "geometry")


def zone_pickup_counts(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean trips and income per pickup zone, for every zone of the lookup."""
    per_zone = clean.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("pickups"), F.sum("total_amount").alias("income")
    )
    joined = lookup.join(per_zone, lookup["LocationID"] == per_zone["PULocationID"], "left")
    return joined.select(
        lookup["LocationID"],
        lookup["Borough"],
        lookup["Zone"],
        F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce(F.col("income"), F.lit(0.0)).cast("double").alias("income"),
    )


def zone_dropoff_counts(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean trips and income per drop-off zone, for every zone of the lookup."""
    per_zone = clean.groupBy("DOLocationID").agg(
        F.count(F.lit(1)).alias("dropoffs"), F.sum("total_amount").alias("income")
    )
    joined = lookup.join(per_zone, lookup["LocationID"] == per_zone["DOLocationID"], "left")
    return joined.select(
        lookup["LocationID"],
        lookup["Borough"],
        lookup["Zone"],
        F.coalesce(F.col("dropoffs"), F.lit(0)).cast("bigint").alias("dropoffs"),
        F.coalesce(F.col("income"), F.lit(0.0)).cast("double").alias("income"),
    )


def borough_flow_matrix(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean trips and income between pickup and drop-off boroughs.

    Trips are first reduced to one row per zone pair, then each side's borough is looked
    up; a code missing from the lookup gives a NULL borough.
    """
    pairs = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("income")
    )
    boroughs = lookup.select("LocationID", "Borough")
    pu = boroughs.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("pu_borough"))
    do = boroughs.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("do_borough"))
    named = pairs.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    return named.groupBy("pu_borough", "do_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), income_of("income").alias("income")
    )


def unmatched_zone_counts(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw trips per side and zone code for codes with no known zone.

    A code is unknown when the lookup lacks it or names its borough ``Unknown``.
    """
    sides = raw.selectExpr(
        "stack(2, 'pickup', PULocationID, 'dropoff', DOLocationID) AS (side, LocationID)"
    )
    counts = sides.groupBy("side", "LocationID").agg(F.count(F.lit(1)).alias("rows"))
    known = lookup.where(~F.col("Borough").eqNullSafe(F.lit("Unknown"))).select("LocationID").distinct()
    return counts.join(known, "LocationID", "left_anti").select(
        "side", F.col("LocationID").cast("int"), "rows"
    )


def zone_lookup_mismatches(lookup: DataFrame, shapes: DataFrame) -> DataFrame:
    """Codes missing on either side, codes with several shapes, and differing zone names."""
    shape_counts = shapes.groupBy("LocationID").agg(F.count(F.lit(1)).alias("shapes"))
    codes = lookup.select("LocationID").distinct()
    no_shape = codes.join(shape_counts, "LocationID", "left_anti").select(
        "LocationID", F.lit("no_shape").alias("issue"), F.lit(0).cast("bigint").alias("shapes")
    )
    no_lookup = shape_counts.join(codes, "LocationID", "left_anti").select(
        "LocationID", F.lit("no_lookup").alias("issue"), "shapes"
    )
    several = shape_counts.where(F.col("shapes") > 1).select(
        "LocationID", F.lit("several_shapes").alias("issue"), "shapes"
    )
    differs = (
        lookup.select("LocationID", F.col("Zone").alias("lookup_zone"))
        .join(shapes.select("LocationID", F.col("zone").alias("shape_zone")), "LocationID")
        .where(~F.col("lookup_zone").eqNullSafe(F.col("shape_zone")))
        .select("LocationID")
        .distinct()
        .join(shape_counts, "LocationID")
        .select("LocationID", F.lit("name_differs").alias("issue"), "shapes")
    )
    return no_shape.unionByName(no_lookup).unionByName(several).unionByName(differs)


# Jobs over a data folder ----------------------------------------------------------------


def zone_area_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_area_layer(zone_scan(spark, data_dir))


def zone_pickup_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    clean = clean_trips(read_trips(spark, data_dir))
    return zone_pickup_counts(clean, zone_lookup_scan(spark, data_dir))


def zone_dropoff_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    clean = clean_trips(read_trips(spark, data_dir))
    return zone_dropoff_counts(clean, zone_lookup_scan(spark, data_dir))


def borough_flow_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    clean = clean_trips(read_trips(spark, data_dir))
    return borough_flow_matrix(clean, zone_lookup_scan(spark, data_dir))


def unmatched_zone_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_zone_counts(read_trips(spark, data_dir), zone_lookup_scan(spark, data_dir))


def zone_lookup_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_lookup_mismatches(zone_lookup_scan(spark, data_dir), zone_scan(spark, data_dir))


# Reference SQL (DuckDB) ---------------------------------------------------------------------

ZONE_PICKUP_COUNTS_SQL = f"""
SELECT z.LocationID, z.Borough, z.Zone, CAST(count(c.PULocationID) AS BIGINT) AS pickups,
       CAST(coalesce(sum(c.total_amount), 0) AS DOUBLE) AS income
FROM zone_lookup z LEFT JOIN ({CLEAN_TRIPS_WITH_ID_SQL}) c ON c.PULocationID = z.LocationID
GROUP BY z.LocationID, z.Borough, z.Zone
"""

ZONE_DROPOFF_COUNTS_SQL = f"""
SELECT z.LocationID, z.Borough, z.Zone, CAST(count(c.DOLocationID) AS BIGINT) AS dropoffs,
       CAST(coalesce(sum(c.total_amount), 0) AS DOUBLE) AS income
FROM zone_lookup z LEFT JOIN ({CLEAN_TRIPS_WITH_ID_SQL}) c ON c.DOLocationID = z.LocationID
GROUP BY z.LocationID, z.Borough, z.Zone
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT p.Borough AS pu_borough, d.Borough AS do_borough, CAST(count(*) AS BIGINT) AS trips,
       CAST(coalesce(sum(c.total_amount), 0) AS DOUBLE) AS income
FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
LEFT JOIN zone_lookup p ON p.LocationID = c.PULocationID
LEFT JOIN zone_lookup d ON d.LocationID = c.DOLocationID
GROUP BY 1, 2
"""

UNMATCHED_ZONE_COUNTS_SQL = """
SELECT side, CAST(code AS INTEGER) AS LocationID, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'pickup' AS side, PULocationID AS code FROM trip_records
  UNION ALL SELECT 'dropoff', DOLocationID FROM trip_records
) s
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z
                  WHERE z.LocationID = s.code AND z.Borough IS DISTINCT FROM 'Unknown')
GROUP BY 1, 2
"""

ZONE_LOOKUP_MISMATCHES_SQL = """
WITH sc AS (SELECT LocationID, count(*) AS shapes FROM zone_shapes GROUP BY 1)
SELECT LocationID, 'no_shape' AS issue, CAST(0 AS BIGINT) AS shapes FROM zone_lookup
WHERE LocationID NOT IN (SELECT LocationID FROM zone_shapes)
UNION ALL
SELECT LocationID, 'no_lookup', CAST(shapes AS BIGINT) FROM sc
WHERE LocationID NOT IN (SELECT LocationID FROM zone_lookup)
UNION ALL
SELECT LocationID, 'several_shapes', CAST(shapes AS BIGINT) FROM sc WHERE shapes > 1
UNION ALL
SELECT DISTINCT l.LocationID, 'name_differs', CAST(sc.shapes AS BIGINT)
FROM zone_lookup l JOIN zone_shapes s ON s.LocationID = l.LocationID
JOIN sc ON sc.LocationID = l.LocationID
WHERE l.Zone IS DISTINCT FROM s.zone
"""
