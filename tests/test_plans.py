"""Physical plans: pruned scans, pushed filters, no Python UDFs, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from paddock import jobs
from paddock.sources.readers import LandedTables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema lines of the scans of one landed table."""
    blocks = plan.split("\n\n")
    return [re.search(r"ReadSchema: (.*)", b).group(1) for b in blocks
            if f"{table}.parquet" in b and "ReadSchema" in b]


def test_race_results_reads_only_used_columns(spark, sf001):
    plan = plan_of(jobs.race_results_mart(spark, sf001))
    results_scans = scan_schemas(plan, "results")
    assert results_scans
    for schema in results_scans:
        for unused in ("statusId", "laps", "fastestLapSpeed", "positionText", "milliseconds"):
            assert unused not in schema, schema
    for schema in scan_schemas(plan, "circuits"):
        assert "lat" not in schema and "country" not in schema


def test_delivery_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(LandedTables(spark, sf001).delivery("results", "2024-03-04"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(file_date,2024-03-04\)", plan)
    plan = plan_of(jobs.results_as_of_delivery(spark, sf001))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(file_date,2024-06-03\)", plan)


def test_results_share_one_shuffle_for_both_picks(spark, sf001):
    plan = plan_of(jobs.processed(spark, sf001).results())
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"Exchange \(\d+\)", tree)) == 1, tree
    assert len(re.findall(r"hashpartitioning\(raceId#\d+L, \d+\), REPARTITION_BY_COL", plan)) == 1


BATCH_JOBS = [jobs.race_results_mart, jobs.driver_standings_view, jobs.calculated_results_mart,
              jobs.driver_dominance_rank, jobs.top_drivers_by_season, jobs.teammate_head_to_head,
              jobs.race_gaps_to_leader, jobs.lap_consistency, jobs.stint_lengths, jobs.circuit_lap_records,
              jobs.approx_lap_time_quantiles, jobs.reference_integrity_report, jobs.constructor_history,
              jobs.driver_scd2, jobs.late_arrivals, jobs.race_summary]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_udf_and_no_cartesian_product(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
