"""Every question with a portable SQL statement gives the same rows as that statement in DuckDB."""

from __future__ import annotations

import os

import pytest

from farelane import catalog
from farelane.plans import geo as geo_plans
from farelane.plans import lines as line_plans
from farelane.plans import zoned as zoned_plans
from farelane.plans.duckdb_sql import STATEMENTS
from tests.compare import duckdb_rows, same_rows


def _plan(name):
    """The Spark form of each question, as a function of (spark, tables_dir)."""
    direct = {
        "hourly_pickup_centroid": lambda s, d: geo_plans.hourly_pickup_centroid(catalog.geo_trips(s, d)),
        "hourly_pickup_centroid_keep_unknown": lambda s, d: geo_plans.hourly_pickup_centroid(
            catalog.geo_trips(s, d), keep_unknown_hour=True
        ),
        "longest_trip_per_vendor": lambda s, d: geo_plans.longest_trip_per_vendor(catalog.geo_trips(s, d)),
        "conform_geo_trips": lambda s, d: geo_plans.conform_geo_trips(catalog.geo_trips(s, d)),
        "zone_pair_flows": lambda s, d: zoned_plans.zone_pair_flows(catalog.zoned_trips(s, d), catalog.zones(s, d)),
        "revenue_by_borough": lambda s, d: zoned_plans.revenue_by_borough(catalog.zoned_trips(s, d), catalog.zones(s, d)),
        "hourly_pickup_centroid_text": lambda s, d: line_plans.hourly_pickup_centroid_text(catalog.trip_lines(s, d)),
    }
    return direct.get(name) or getattr(catalog, name)


# Questions whose rows may legitimately differ in columns outside these (ties any of which is right).
COMPARED_COLUMNS = {
    "latest_trip_versions": ["trip_id", "received_at", "total_amount", "tip_amount"],
    "incremental_trip_merge": ["trip_id", "received_at", "total_amount", "tip_amount"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = _plan(name)(spark, tables_dir)
    sql = STATEMENTS[name]
    cols, _ = duckdb_rows(tables_dir, f"SELECT * FROM ({sql}) LIMIT 0")
    assert df.columns == cols
    if name in COMPARED_COLUMNS:
        keep = COMPARED_COLUMNS[name]
        df = df.select(*keep)
        sql = f"SELECT {', '.join(keep)} FROM ({sql})"
    got = [tuple(r) for r in df.collect()]
    _, want = duckdb_rows(tables_dir, sql)
    problem = same_rows(got, want)
    assert problem is None, problem
