"""Daily runs over a growing folder read new files only and still merge late rows of older days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane import catalog
from farelane.plans import zone_report
from farelane.sources.arrivals import apply_new_files
from tests.compare import same_rows

KEYS = ["trip_id", "received_at", "total_amount", "tip_amount"]


@pytest.fixture()
def landing(spark, sf0001, workdir):
    """A folder that lacks one arrival day and the evening of an earlier one, and those rows."""
    trips = catalog.zoned_trips(spark, sf0001)
    day = F.to_date("received_at").cast("string")
    late = (day == "2024-02-20") | ((day == "2024-02-10") & (F.hour("received_at") >= 12))
    folder = f"{workdir}/landing"
    trips.where(~late).repartition(3).write.parquet(folder)
    return folder, trips.where(late)


def _run(spark, folder, log, apply):
    """Files that were listed as new and those that the applied rows come from."""
    read = []

    def noted(rows):
        read.extend(rows.inputFiles())
        apply(rows)

    return len(apply_new_files(spark, folder, log, noted)), len(read)


def test_zone_report_reads_new_files_only(spark, landing, workdir):
    folder, late = landing
    target = f"{workdir}/report"
    refresh = lambda rows: zone_report.refresh(spark, rows, target)
    assert _run(spark, folder, f"{workdir}/files", refresh) == (3, 3)
    late.coalesce(1).write.mode("append").parquet(folder)
    assert _run(spark, folder, f"{workdir}/files", refresh) == (1, 1)
    zone_report.refresh(spark, spark.read.parquet(folder), f"{workdir}/whole")
    got, want = (zone_report.read_report(spark, path).collect() for path in (target, f"{workdir}/whole"))
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in want]) is None


def test_files_are_applied_again_after_a_failure(spark, landing, workdir):
    folder, _ = landing
    with pytest.raises(ZeroDivisionError):
        apply_new_files(spark, folder, f"{workdir}/files", lambda rows: 1 // 0)
    assert len(apply_new_files(spark, folder, f"{workdir}/files", lambda rows: None)) == 3
