"""Check physical plans for scalability problems that small datasets would not reveal."""

import inspect
import re

import pytest

from playledger.jobs import JOBS
from playledger.operators import session_hours
from playledger.plans import dashboards, logs, mart
from playledger.schemas import EVENT_LOG, INVALID_EVENT_LOG, METRICS_HISTORY
from playledger.sources.inputs import read_table, get_or_seed_table
from tests.support import assert_matches_sql, configured, get_physical_plan

# These jobs trigger Spark actions before returning, so their plans show only the final steps.
_ITERATIVE_JOBS = {"device_households", "cluster_sessions_by_quality"}
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
    and name not in _ITERATIVE_JOBS
]


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_avoid_cross_joins_unbounded_broadcasts_and_single_partition_shuffles(
    spark, odd_dir, job
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(JOBS[job](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
    plan_tree = plan.partition("\n\n")[0]
    for broadcast_subplan in plan_tree.split("BroadcastExchange")[1:]:
        assert (
            re.search("TakeOrdered|Exchange|Scan|Generate|Join", broadcast_subplan)[0]
            == "TakeOrdered"
        )


@pytest.mark.parametrize(
    ("job", "layout", "days", "pushed"),
    [
        (logs.event_lookup, EVENT_LOG, (20251028, 20251031), "EqualTo(event,seek)"),
        (
            logs.reason_lookup,
            INVALID_EVENT_LOG,
            (20251029, 20251031),
            "EqualTo(error_reason,MALFORMED)",
        ),
        (
            dashboards.video_trend,
            METRICS_HISTORY,
            (20250926, 20251026),
            "EqualTo(video_id,vd-premiere-01)",
        ),
    ],
)
def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, out_dir, job, layout, days, pushed
):
    get_or_seed_table(spark, odd_dir, out_dir, layout)
    result_df = job(spark, out_dir)
    (partition_filters,) = re.findall(
        "PartitionFilters: .*", get_physical_plan(result_df)
    )
    assert f">= {days[0]}" in partition_filters and f"<= {days[1]}" in partition_filters
    assert pushed in get_physical_plan(result_df)
    assert result_df.count() == job(spark, odd_dir).count() > 0


def test_recent_hours_scans_only_the_latest_partitions(spark, odd_dir, out_dir):
    get_or_seed_table(spark, odd_dir, out_dir, METRICS_HISTORY)
    result_df = dashboards.recent_hours(spark, out_dir)
    assert re.search(r"PartitionFilters: .*>= 20251025", get_physical_plan(result_df))
    assert_matches_sql(result_df, "recent_hours", odd_dir)


def test_startup_metrics_push_down_event_type_filters(spark, odd_dir):
    timing_filters, video_filters = re.findall(
        "PushedFilters: .*", get_physical_plan(mart.mart_startup(spark, odd_dir))
    )
    assert (
        "In(event, [attempt,playing])" in timing_filters
        and "EqualTo(event,video_id)" in video_filters
    )


def test_mart_shuffles_events_once_by_session_and_slice(spark, odd_dir):
    plan = get_physical_plan(
        session_hours.session_slices(read_table(spark, odd_dir, EVENT_LOG))
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", shuffle)
        for shuffle in re.findall(r"hashpartitioning\(.*", plan)
    ]
    assert shuffle_keys == [["sessid", "slice"]]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("ingest_lag_by_hour", 1),
        ("approx_heavy_sessions", 1),
        ("approx_audience_overlap", 1),
        ("startup_percentiles", 2),
    ],
)
def test_reports_reuse_intermediate_results_without_rescanning(
    spark, odd_dir, job, scans
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(JOBS[job](spark, odd_dir))
    assert plan.count("ReadSchema") == scans


def test_top_videos_applies_partial_limit_before_shuffle_by_day(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(dashboards.top_videos_per_day(spark, odd_dir)),
    )


def test_validation_avoids_shuffles_regardless_of_input_size(
    spark, odd_dir, large_sample_dir
):
    for data_dir in (odd_dir, large_sample_dir):
        assert "Exchange" not in get_physical_plan(
            JOBS["validate_requests"](spark, data_dir)
        )


def test_heavy_sessions_are_counted_without_python_udfs(spark, odd_dir):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(JOBS["approx_heavy_sessions"](spark, odd_dir)),
    )
