"""Tests for per-run column statistics of published marts, using a small handcrafted dataset."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support import row_counts, day, count_files_read, make_log_df
from trailkeep import MART, MODELS
from trailkeep.plans import publishing
from trailkeep.plans.publishing import describe_table, publish_archive_catalog
from trailkeep.plans.schedule import MONTHLY_RUNS, TimeRange, new_archive
from trailkeep.session import materialize

FIRST, SECOND, THIRD = MONTHLY_RUNS
SESSIONS_TABLE = "audit_logs_archive.audit_sessions_archive"
TAGS_TABLE = "audit_logs_archive.audit_tag_references_archive"


@pytest.fixture
def logs(spark, tmp_path, monkeypatch):
    """Limit the job to two logs: sessions (no new rows in the second run) and tags (empty)."""
    march = datetime(2024, 3, 5)
    sessions = (
        [(1, day(1), day(1))] * 2 + [(None, None, day(2))] + [(None, march, march)] * 2
    )
    columns = ("session_id", "created_on", "visible_from")
    rows_by_log = {
        "sessions": [dict(zip(columns, row, strict=True)) for row in sessions],
        "tag_references": [],
    }
    for log, rows in rows_by_log.items():
        log_df = make_log_df(spark, log, rows, "visible_from", "visible_to")
        log_df.write.parquet(f"{tmp_path}/logs/{log}.parquet")
    models = [MODELS[log] for log in rows_by_log]
    monkeypatch.setattr(
        publishing,
        "new_archive",
        lambda spark, **options: new_archive(spark, *models, **options),
    )
    return f"{tmp_path}/logs"


def counts(report_df, table, column):
    column_stats_df = report_df.filter(
        (report_df.table_name == table) & (report_df.column_name == column)
    )
    return row_counts(column_stats_df, "run_at", "row_count", "null_rows")


def test_scans_each_mart_file_once(spark, tmp_path, logs, configure, monkeypatch):
    # Adaptive query execution would hide the scans below a shuffle from `count_files_read`.
    configure({"spark.sql.adaptive.enabled": "false"})
    file_counts = []

    def count_files_and_materialize(df):
        file_counts.append(count_files_read(df))
        return materialize(df)

    monkeypatch.setattr(publishing, "materialize", count_files_and_materialize)
    publish_archive_catalog(spark, logs, str(tmp_path))
    assert sum(file_counts) == len(list((tmp_path / MART).rglob("*.parquet"))) > 0


def test_counts_cover_all_runs_including_nulls_duplicates_and_empty_marts(spark, logs):
    report_df = publish_archive_catalog(spark, logs)
    assert counts(report_df, SESSIONS_TABLE, "session_id") == Counter(
        [(FIRST, 3, 1), (SECOND, 3, 1), (THIRD, 5, 3)]
    )
    assert counts(report_df, TAGS_TABLE, "tag_name") == Counter(
        (run_at, 0, 0) for run_at in MONTHLY_RUNS
    )
    expected_df = describe_table(spark, SESSIONS_TABLE).union(
        describe_table(spark, TAGS_TABLE)
    )
    assert row_counts(
        report_df.filter(f"run_at = '{THIRD}'").drop("run_at")
    ) == row_counts(expected_df)


def test_counts_include_existing_target_rows(spark, tmp_path, logs):
    publish_archive_catalog(spark, logs, str(tmp_path), TimeRange(day(1), FIRST))
    report_df = publish_archive_catalog(
        spark, logs, str(tmp_path), TimeRange(FIRST, THIRD)
    )
    assert counts(report_df, SESSIONS_TABLE, "created_on") == Counter(
        [(SECOND, 3, 1), (THIRD, 5, 1)]
    )
