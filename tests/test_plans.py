"""Physical plans: no Python evaluation, broadcast zone lookups, pushed filters, partial aggregation."""

from __future__ import annotations

import pytest

from farelane import catalog
from farelane.plans import geo as geo_plans
from farelane.plans import lines as line_plans
from farelane.plans import zoned as zoned_plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return (
        catalog.geo_trips(spark, sf0001),
        catalog.zoned_trips(spark, sf0001),
        catalog.zones(spark, sf0001),
        catalog.trip_lines(spark, sf0001),
    )


def test_questions_run_without_python_workers(tables):
    geo, trips, zones, lines = tables
    for df in [
        geo_plans.hourly_pickup_centroid(geo),
        geo_plans.longest_trip_per_vendor(geo),
        zoned_plans.same_borough_trips(trips, zones),
        zoned_plans.night_trips_per_vendor(trips),
        zoned_plans.zone_pair_flows(trips, zones),
        zoned_plans.revenue_by_borough(trips, zones),
        line_plans.hourly_pickup_centroid_text(lines),
        line_plans.longest_trip_head_sample(lines),
    ]:
        p = _plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_zone_lookups_are_broadcast(tables):
    _, trips, zones, _ = tables
    p = _plan(zoned_plans.zone_pair_flows(trips, zones))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_filters_and_columns_reach_the_scan(tables):
    _, trips, _, _ = tables
    p = _plan(zoned_plans.out_of_span_trips(trips))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in p or "Or(LessThan(tpep_pickup_datetime" in p
    assert "ReadSchema: struct<trip_id:bigint,VendorID:int,tpep_pickup_datetime:timestamp_ntz,received_at:timestamp_ntz>" in p


def test_grouped_questions_aggregate_before_the_shuffle(tables):
    geo, trips, zones, _ = tables
    for df in [zoned_plans.revenue_by_borough(trips, zones), geo_plans.longest_trip_per_vendor(geo)]:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in text


def test_top_rows_limit_per_group_before_shuffle(tables):
    geo = tables[0]
    plan = geo_plans.longest_trips_top_n_per_vendor(geo, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
