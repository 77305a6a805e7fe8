"""Every question as a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``):
``geo_trips``, ``zoned_trips``, ``trip_lines`` and ``zones``. Each function
reads what it needs, runs the question and returns a lazy DataFrame. Questions
whose job writes files run the job into a fresh folder under the session's
``spark.checkpoint.dir`` (the cluster's shared folder) and return the written
result read back, so what is returned is what a downstream reader would see.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans import geo as geo_plans
from farelane.plans import idle_taxis, jobs
from farelane.plans import lines as line_plans
from farelane.plans import operations, places
from farelane.plans import sql as sql_plans
from farelane.plans import vendor_statements
from farelane.plans import zoned as zoned_plans
from farelane.sources.arrivals import apply_new_files
from farelane.sources.readers import CSV_TIMESTAMP_FORMAT, load_table, read_geo_trips, read_trip_lines, read_trips, read_zones
from farelane.sources.schemas import ZONED_TRIPS_SCHEMA


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def geo_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_geo_trips(spark, _path(tables_dir, "geo_trips"), "parquet")


def zoned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, _path(tables_dir, "zoned_trips"), "parquet")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, _path(tables_dir, "zones"), "parquet")


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trip_lines(spark, _path(tables_dir, "trip_lines"), "parquet")


def results_base(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under ``spark.checkpoint.dir``.

    The checkpoint folder is the cluster's shared, reliable storage; a
    machine-local temporary folder would not be visible to every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{base.rstrip('/')}/farelane-results/{name}-{uuid.uuid4().hex}"


def _read_single_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(folder)
    )


# ---- coordinate trips ---------------------------------------------------------------


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched valid trips, written as Parquet and read back."""
    out = results_base(spark, "trip_metrics")
    geo_plans.trip_metrics(geo_trips(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.limit_rows(geo_trips(spark, tables_dir))


def longest_trip_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded longest trip per vendor: SQL job over a view, CSV result read back."""
    folder = jobs.longest_trip_rounded_job(
        spark, _path(tables_dir, "geo_trips"), results_base(spark, "longest_trip_rounded"), fmt="parquet"
    )
    schema = (
        "vendor_id int, distance_km double, duration_minutes double, "
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz"
    )
    return _read_single_csv(spark, folder, schema)


def longest_trips_top3_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.longest_trips_top_n_per_vendor(geo_trips(spark, tables_dir), 3)


def longest_trip_per_vendor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.longest_trip_per_vendor_day(geo_trips(spark, tables_dir))


def avg_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.avg_speed_by_hour(geo_trips(spark, tables_dir))


def implausible_speed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.implausible_speed_trips(geo_trips(spark, tables_dir))


def pickup_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.pickup_grid_density(geo_trips(spark, tables_dir))


def zero_fix_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.zero_fix_rate_by_vendor(geo_trips(spark, tables_dir))


def pickup_centroid_by_vendor_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.pickup_centroid_by_vendor_hour(geo_trips(spark, tables_dir))


def dropoff_centroid_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.dropoff_centroid_by_hour(geo_trips(spark, tables_dir))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.distance_histogram(geo_trips(spark, tables_dir))


def approx_distinct_pickup_cells_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.approx_distinct_pickup_cells_by_hour(geo_trips(spark, tables_dir))


def geo_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_plans.geo_field_quality(geo_trips(spark, tables_dir))


def quarantine_geo_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split into clean and quarantine tables; returns the quarantine table read back."""
    base = results_base(spark, "quarantine_geo_rows")
    _, quarantine = jobs.quarantine_geo_rows_job(
        spark, _path(tables_dir, "geo_trips"), f"{base}/clean", f"{base}/quarantine", fmt="parquet"
    )
    return spark.read.parquet(quarantine)


# ---- raw lines ----------------------------------------------------------------------


def parse_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_plans.parse_trip_lines(trip_lines(spark, tables_dir))


def longest_trip_head_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job, which writes one text line per vendor, and returns its unrounded rows."""
    _, result = jobs.longest_trip_head_sample_job(
        spark, _path(tables_dir, "trip_lines"), results_base(spark, "longest_trip_head_sample"), fmt="parquet"
    )
    return result


# ---- zone-id trips ------------------------------------------------------------------


def same_borough_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-borough trips: Parquet job, Parquet result read back in order."""
    folder = jobs.same_borough_trips_job(
        spark,
        _path(tables_dir, "zoned_trips"),
        _path(tables_dir, "zones"),
        results_base(spark, "same_borough_trips"),
        in_fmt="parquet",
        out_fmt="parquet",
    )
    return spark.read.parquet(folder).orderBy(F.col("total_trips").desc(), F.col("borough").asc_nulls_last())


def night_trips_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night trips per vendor: SQL job over a view, Parquet result read back in order."""
    folder = jobs.night_trips_per_vendor_job(
        spark, _path(tables_dir, "zoned_trips"), results_base(spark, "night_trips_per_vendor"), out_fmt="parquet"
    )
    return spark.read.parquet(folder).orderBy(F.col("night_trips").desc(), F.col("vendor_id").asc_nulls_last())


def zone_pair_flows_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest pairs: job writing one CSV file, read back in order."""
    folder = jobs.zone_pair_flows_top5_job(
        spark, _path(tables_dir, "zoned_trips"), _path(tables_dir, "zones"), results_base(spark, "zone_pair_flows_top5")
    )
    back = _read_single_csv(spark, folder, "pickup_zone string, dropoff_zone string, total_trips bigint")
    return back.orderBy(F.col("total_trips").desc(), "pickup_zone", "dropoff_zone")


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.borough_flow_matrix(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def hourly_trips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.hourly_trips_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def night_trips_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.night_trips_per_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def rush_hour_trips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.rush_hour_trips_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def revenue_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.revenue_by_zone(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def daily_revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.daily_revenue_by_vendor(zoned_trips(spark, tables_dir))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.fare_total_mismatch(zoned_trips(spark, tables_dir))


def refund_trips_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.refund_trips_by_vendor(zoned_trips(spark, tables_dir))


def trip_duration_stats_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.trip_duration_stats_by_vendor(zoned_trips(spark, tables_dir))


def tip_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.tip_rate_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def busiest_pickup_zone_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.busiest_pickup_zone_per_hour(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def same_zone_share_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.same_zone_share_by_zone(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def payment_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.payment_mix_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def airport_pickups_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.airport_pickups_by_hour(zoned_trips(spark, tables_dir))


def revenue_rollup_borough_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.revenue_rollup_borough_zone(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def vendor_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.vendor_share_by_month(zoned_trips(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.duplicate_delivery_report(zoned_trips(spark, tables_dir))


def late_arrival_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.late_arrival_by_day(zoned_trips(spark, tables_dir))


def out_of_span_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.out_of_span_trips(zoned_trips(spark, tables_dir))


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.daily_trip_counts(zoned_trips(spark, tables_dir))


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.unmatched_zone_ids(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.zone_label_collisions(zones(spark, tables_dir))


def approx_duration_quantiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.approx_duration_quantiles_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def approx_fare_quantiles_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.approx_fare_quantiles_by_vendor(zoned_trips(spark, tables_dir))


def heavy_hitter_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.heavy_hitter_zone_pairs(zoned_trips(spark, tables_dir))


def borough_duration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.borough_duration_matrix(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def sampled_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zoned_plans.sampled_revenue_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def latest_trip_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per trip, written (replacing any earlier run) and read back."""
    out = results_base(spark, "latest_trip_versions")
    jobs.latest_trip_versions_job(spark, _path(tables_dir, "zoned_trips"), out)
    return spark.read.parquet(out)


def partition_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written partitioned by pickup month and read back with ``pickup_month``."""
    out = results_base(spark, "partition_trips_by_month")
    jobs.partition_trips_by_month(zoned_trips(spark, tables_dir), out)
    back = spark.read.parquet(out)
    return back.select(*[f.name for f in ZONED_TRIPS_SCHEMA.fields], F.col("pickup_month").cast("string"))


def revenue_by_borough_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup borough straight from the Parquet tables (no file job)."""
    return zoned_plans.revenue_by_borough(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


# ---- zone-flow graph ------------------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import zone_flow_pagerank as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_flow_pagerank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import zone_flow_pagerank_by_month as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import zone_flow_components as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def hops_from_hot_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import hops_from_hot_zone as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_flow_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import zone_flow_backbone as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.graphs import zone_communities as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


# ---- places ---------------------------------------------------------------------------

# A month, a span across two months and the quarter of the coordinate trips.
CELL_RANGES = [(date(2015, 1, 1), date(2015, 1, 31)), (date(2015, 1, 20), date(2015, 2, 10)), (date(2015, 1, 1), date(2015, 3, 31))]
# Part of the centre: west, east, south, north.
BOX = ("-74.00", "-73.98", "40.74", "40.76")


def distinct_pickup_cells_in_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of every date, written first, then asked for the ranges."""
    days = results_base(spark, "pickup_cells_by_day")
    places.add_to_days(spark, geo_trips(spark, tables_dir), days)
    return places.distinct_cells_in_ranges(spark, days, CELL_RANGES)


def trips_picked_up_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips laid out by position, then those of the box read back."""
    table = results_base(spark, "trips_by_position")
    places.write_by_position(geo_trips(spark, tables_dir), table)
    return places.trips_in_box(spark, table, *BOX)


def pickup_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.pickup_areas(geo_trips(spark, tables_dir))


# ---- fitted models --------------------------------------------------------------------


def fare_per_mile_fit_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.models import fare_per_mile_fit_by_vendor as run

    return run(zoned_trips(spark, tables_dir))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.models import trip_duration_model as run

    return run(zoned_trips(spark, tables_dir))


def tip_given_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.models import tip_given_classifier as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_hour_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.models import zone_hour_demand_forecast as run

    return run(zoned_trips(spark, tables_dir), zones(spark, tables_dir))


def zone_demand_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting levels of daily pickups per zone in the first quarter of 2024."""
    from farelane.plans.demand_levels import zone_demand_levels as run

    return run(zoned_trips(spark, tables_dir), date(2024, 1, 1), date(2024, 3, 31))


def pickup_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from farelane.plans.models import pickup_hotspot_clusters as run

    return run(geo_plans.valid_pickups(geo_trips(spark, tables_dir)))


def incremental_trip_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery batches merged into a trip-keyed target (two bounded runs), read back."""
    from farelane.operators.merge import incremental_merge, read_target

    base = results_base(spark, "incremental_trip_merge")
    target, log = f"{base}/target", f"{base}/log"
    trips = zoned_trips(spark, tables_dir)
    incremental_merge(spark, trips, target, log, stop_after=10)
    apply_new_files(spark, _path(tables_dir, "zoned_trips"), f"{base}/files", lambda rows: incremental_merge(spark, rows, target, log))
    return read_target(spark, target)


def refresh_daily_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and zone after all daily deliveries (two bounded runs), read back."""
    from farelane.plans import zone_report

    target = results_base(spark, "daily_zone_report")
    trips = zoned_trips(spark, tables_dir)
    zone_report.refresh(spark, trips, target, stop_after=10)
    apply_new_files(spark, _path(tables_dir, "zoned_trips"), f"{target}/files", lambda rows: zone_report.refresh(spark, rows, target))
    return zone_report.read_report(spark, target)


def close_monthly_vendor_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of all months, closed in two runs of which the first stops after two months, read back."""
    target = results_base(spark, "vendor_statements")
    trips = zoned_trips(spark, tables_dir)
    vendor_statements.close_months(spark, trips, target, stop_after=2)
    vendor_statements.close_months(spark, trips, target)
    return vendor_statements.read_statements(spark, target)


# ---- running a fleet ------------------------------------------------------------------


def rebalance_idle_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_taxis.rebalance_idle_taxis(zoned_trips(spark, tables_dir))


def last_dropoff_before_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_taxis.last_dropoff_before_pickup(zoned_trips(spark, tables_dir))


def revenue_restatement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.revenue_restatement_by_day(zoned_trips(spark, tables_dir))


def hourly_travel_by_file_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.hourly_travel_by_file_year(geo_trips(spark, tables_dir), zoned_trips(spark, tables_dir))


def peak_trips_under_way_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.peak_trips_under_way_by_day(zoned_trips(spark, tables_dir))


def poolable_trips_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.poolable_trips_by_zone(zoned_trips(spark, tables_dir))


def overcharge_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.overcharge_suspects(zoned_trips(spark, tables_dir))


def publish_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table, read back; rejected trips are written beside it."""
    base = results_base(spark, "publish_clean_trips")
    trips, zone_table = zoned_trips(spark, tables_dir), zones(spark, tables_dir)
    return spark.read.parquet(jobs.publish_clean_trips_job(spark, trips, zone_table, f"{base}/published", f"{base}/rejected"))
