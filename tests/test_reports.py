"""Tests for report boundary conditions and the accuracy of approximate percentiles."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import row_counts, day, make_log_df, run_sql, sample_folder
from trailkeep import MODELS, Capture
from trailkeep.functions.times import MICROSECOND
from trailkeep.plans.completeness import missed_rows_report
from trailkeep.plans.models import TIME_COLUMNS
from trailkeep.plans.schedule import new_archive, run_schedule
from trailkeep.plans.tuning import (
    arrival_delay_percentiles,
    compute_arrival_delays,
    lookback_tradeoff,
)
from trailkeep.reports import credits
from trailkeep.reports.activity import build_session_audit_trail, build_user_timeline
from trailkeep.reports.audit import build_user_audit
from trailkeep.reports.credits import attribute_credits
from trailkeep.reports.logins import (
    detect_failure_bursts,
    login_new_addresses,
    build_client_ip_history,
)
from trailkeep.reports.plain_sql import STATEMENTS
from trailkeep.reports.workload import (
    compute_latency_percentiles,
    compute_peak_concurrency,
    query_latency_percentiles,
)
from trailkeep.sources.logs import ACTIVITY_LOGS, LOGS, TAG_ASSIGNMENT_KEY


def logins(spark, attempts):
    """Build login history from (user, timestamp, outcome, IP) tuples, duplicating each row."""
    columns = ("user_name", "event_timestamp", "is_success", "client_ip")
    rows = [
        dict(zip(columns, row, strict=True), event_id=n)
        for n, row in enumerate(attempts)
    ]
    return make_log_df(spark, "login_history", rows * 2)


def statements(spark, queries):
    """Build one warehouse's query history from (user, start, end) tuples, duplicating each row."""
    columns = ("user_name", "start_time", "end_time")
    rows = [
        dict(zip(columns, query, strict=True), query_id=str(n), warehouse_id=1)
        for n, query in enumerate(queries)
    ]
    return make_log_df(spark, "query_history", rows * 2)


def assert_quantiles(estimates, values, quantiles, tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        bounds = [quantile - tolerance, quantile + tolerance]
        lower, upper = np.quantile(values, bounds, method="inverted_cdf")
        assert lower <= estimate <= upper


def test_failure_bursts_match_reference_implementation(spark):
    rng, gap = random.Random(9), timedelta(minutes=10)
    jitter = [MICROSECOND * count for count in (-1, 0, 0, 0, 1)]
    attempts = [
        (
            rng.choice("ABCDEFGH"),
            day(1) + gap / 2 * rng.randrange(150) + rng.choice(jitter),
            rng.choice(["NO", "NO", "NO", "YES", None]),
            rng.choice(["x", "y", "z", None]),
        )
        for _ in range(1500)
    ]
    expected = []
    for user in "ABCDEFGH":
        user_attempts = sorted(
            (row for row in attempts if row[0] == user), key=lambda row: row[1]
        )
        success_times = [
            time for _, time, outcome, _ in user_attempts if outcome == "YES"
        ]
        bursts = []
        for _, time, _, ip in (row for row in user_attempts if row[2] == "NO"):
            if not bursts or time - bursts[-1][-1][0] > gap:
                bursts.append([])
            bursts[-1].append((time, ip))
        for times, ips in (
            zip(*burst, strict=True) for burst in bursts if len(burst) >= 3
        ):
            has_success = any(
                times[-1] <= time <= times[-1] + gap for time in success_times
            )
            distinct_ip_count = len(set(ips) - {None})
            expected.append(
                (user, times[0], times[-1], len(times), distinct_ip_count, has_success)
            )
    assert row_counts(
        detect_failure_bursts(logins(spark, attempts), gap, min_failures=3)
    ) == Counter(expected)


def test_earlier_address_count_excludes_ips_first_seen_at_same_time(spark):
    attempts = [
        ("x", day(1)),
        ("y", day(2)),
        ("z", day(2)),
        ("x", day(3)),
        ("w", day(3)),
    ]
    logins_df = logins(spark, [("A", time, "YES", ip) for ip, time in attempts])
    history_df = build_client_ip_history(logins_df).select(
        "client_ip", "earlier_addresses"
    )
    assert dict(history_df.collect()) == {"x": 0, "y": 1, "z": 1, "w": 3}


def test_timeline_breaks_timestamp_ties_by_kind_then_lexicographically(spark):
    sessions = [
        {"session_id": n, "user_name": "A", "created_on": day(1)} for n in (9, 10)
    ]
    timeline_df = build_user_timeline(
        logins(spark, [("A", day(1), "YES", None)]),
        make_log_df(spark, "sessions", sessions),
        statements(spark, [("A", day(1) + MICROSECOND, None), ("A", day(1), None)]),
    )
    assert timeline_df.sort("seq").select(
        "seq", "kind", "event_ref", "gap_micros"
    ).collect() == [
        (1, "login", "0", None),
        (2, "session", "10", 0),
        (3, "session", "9", 0),
        (4, "query", "1", 0),
        (5, "query", "0", 1),
    ]


def test_peak_concurrency_includes_overnight_queries_and_excludes_end_time(spark):
    spans = [
        (day(1), day(2, 5)),
        (day(2, 1), day(2, 2)),
        (day(2, 2), day(2, 3)),
        (day(2), day(2)),
    ]
    peaks_df = compute_peak_concurrency(
        statements(spark, [("A", *span) for span in spans])
    )
    assert row_counts(peaks_df, "queries", "peak", "peak_at") == {
        (1, 1, day(1)): 1,
        (2, 2, day(2, 1)): 1,
    }


def test_credits_are_prorated_by_overlap_including_unaligned_hours(spark):
    rng, hour = random.Random(10), timedelta(hours=1)
    hourly_credits = {
        day(1) + hour / 3 * n: rng.choice([None, 1.0, 2.5]) for n in range(0, 99, 2)
    }
    start_times = [day(1) + hour / 6 * rng.randrange(170) for _ in range(20)]
    queries = [
        (rng.choice([*"ABCDE", None]), start, start + hour / 6 * rng.randrange(-1, 14))
        for start in start_times
    ]
    queries.append(("since ever", datetime(1900, 1, 1), day(1, 1)))
    expected = defaultdict(float)
    for hour_start, credits_used in hourly_credits.items():
        hour_end = hour_start + hour
        overlaps = [
            (user, min(end, hour_end) - max(start, hour_start))
            for user, start, end in queries
        ]
        shares = [share for share in overlaps if share[1] > timedelta()] or [
            (None, hour)
        ]
        total_overlap = sum((overlap for _, overlap in shares), timedelta())
        for user, overlap in shares:
            expected[user] += (credits_used or 0) * (overlap / total_overlap)
    metering = [
        {"warehouse_id": 1, "start_time": t, "credits_used": c}
        for t, c in hourly_credits.items()
    ]
    actual_df = attribute_credits(
        make_log_df(spark, "warehouse_metering_history", metering),
        statements(spark, queries),
    )
    assert dict(actual_df.select("user_name", "credits").collect()) == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def archive(spark):
    monthly_archive = new_archive(spark)
    run_schedule(monthly_archive, Capture(spark, sample_folder("sf0.001")))
    return monthly_archive


@pytest.fixture(scope="module")
def archived_february(archive, tmp_path_factory):
    """Export the marts as a capture, with activity logs limited to February.

    Each row version is visible until a later run archives the next version of its key.
    """
    output_dir = tmp_path_factory.mktemp("february")
    for log in MODELS:
        key_cols = TAG_ASSIGNMENT_KEY if log == "tag_references" else LOGS[log].key
        key_condition = " AND ".join(
            f"mart.{col} IS NOT DISTINCT FROM other.{col}" for col in key_cols
        )
        time_col = TIME_COLUMNS.get(log)
        export_sql = f"""
            SELECT * EXCLUDE (archived_at), archived_at AS visible_from, (
                SELECT min(archived_at) FROM mart AS other
                WHERE {key_condition} AND other.archived_at > mart.archived_at
            ) AS visible_to
            FROM mart WHERE {f"month({time_col}) = 2" if log in ACTIVITY_LOGS else "true"}
        """
        arrow_table = run_sql(
            sample_folder("sf0.001"), export_sql, mart=archive.read(log).toArrow()
        )
        pq.write_table(arrow_table, output_dir / f"{log}.parquet")
    return str(output_dir)


def test_session_audit_trail_runs_on_archive_marts(archive):
    logs = ["sessions", "login_history", "query_history"]
    trail_df = build_session_audit_trail(
        *map(archive.read, logs), version="archived_at"
    )
    assert row_counts(trail_df, "session_id") == Counter(
        set(row_counts(archive.read("sessions"), "session_id"))
    )


def test_single_month_audit_matches_filtered_full_audit(archive):
    february_df = build_user_audit(archive, datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert (
        row_counts(february_df)
        == row_counts(build_user_audit(archive).filter("audit_month = '2024-02-01'"))
        != {}
    )


def test_zero_lookback_tradeoff_matches_missed_rows_report(spark, odd_logs):
    missed_counts = Counter()
    for row in missed_rows_report(spark, odd_logs).collect():
        missed_counts[row.log_name, row.reason == "null_time"] += row.missed_rows
    for row in (
        lookback_tradeoff(spark, odd_logs).filter("lookback_hours = 0").collect()
    ):
        assert row.missed_rows == missed_counts[row.log_name, False]
        assert row.null_time_rows == missed_counts[row.log_name, True] > 0


def test_latency_percentiles_cover_every_warehouse_and_month(spark, odd_logs):
    reference_sql = f"""
        SELECT warehouse_id, date_trunc('month', start_time)::DATE, list(total_elapsed_time)
        FROM {STATEMENTS}
        WHERE execution_status = 'SUCCESS'
            AND COLUMNS(['warehouse_id', 'start_time', 'total_elapsed_time']) IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(query_latency_percentiles(spark, odd_logs).collect())
    for row, expected in zip(
        actual, run_sql(odd_logs, reference_sql).to_pylist(), strict=True
    ):
        warehouse_id, month, latencies = expected.values()
        assert row[:3] == (warehouse_id, month, len(latencies))
        assert_quantiles(row[3:], latencies, [0.5, 0.95, 0.99], 0.005)


def test_delay_percentiles_cover_all_rows_with_non_null_timestamps(spark, odd_logs):
    actual = {
        row.log_name: row
        for row in arrival_delay_percentiles(spark, odd_logs).collect()
    }
    time_cols = {
        "query_history": "start_time",
        "access_history": "query_start_time",
        "login_history": "event_timestamp",
    }
    assert actual.keys() == time_cols.keys()
    for log, time_col in time_cols.items():
        reference_sql = f"SELECT date_diff('microsecond', {time_col}, visible_from) / 1e6 FROM {log}"
        delays = run_sql(odd_logs, reference_sql)[0].drop_null().to_numpy()
        assert actual[log][1:3] == (len(delays), (delays > 86_400).sum())
        assert_quantiles(actual[log][3:], delays, [0.5, 0.9, 0.99], 0.001)


def test_approximate_percentiles_stay_accurate_across_many_partitions(spark):
    num_rows = 300_000
    queries_df = spark.range(num_rows, numPartitions=12).selectExpr(
        "string(id) AS query_id",
        "1L AS warehouse_id",
        "'SUCCESS' AS execution_status",
        "id * id AS total_elapsed_time",
        "TIMESTAMP_NTZ '2024-01-01' AS start_time",
        "start_time + make_dt_interval(0, 0, 0, id - 5) AS visible_from",
    )
    values = np.arange(num_rows)
    assert_quantiles(
        compute_latency_percentiles(queries_df).first()[3:],
        values**2,
        [0.5, 0.95, 0.99],
        0.005,
    )
    delays = compute_arrival_delays(queries_df, "start_time").first()
    assert_quantiles(delays[2:], values - 5, [0.5, 0.9, 0.99], 0.001)
