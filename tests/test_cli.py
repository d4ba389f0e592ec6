"""Tests for the CLI, run in the shared test Spark session."""

from datetime import datetime

import pytest

from tests.support import row_counts, day, make_log_df, sample_folder
from trailkeep import MODELS, Archive
from trailkeep.cli import main
from trailkeep.reports.audit import AUDITED_LOGS
from trailkeep.sources.logs import LOGS

LOG = "grants_to_users"


@pytest.fixture
def trailkeep(spark, tmp_path):
    """Provide a function that runs a command on a single-log archive and returns its exit code."""
    return lambda *args: main([*args, "--target", f"{tmp_path}/archive", "--logs", LOG])


def grants(spark, *timestamps):
    return make_log_df(spark, LOG, [{"created_on": ts} for ts in timestamps])


def test_builds_backfills_validates_and_queries_archive(
    spark, trailkeep, capsys, caplog
):
    source_args = ["--database", "global_temp"]
    grants(spark, day(2)).createOrReplaceGlobalTempView(LOG)
    assert trailkeep("run", *source_args, "--at", "2024-01-10T09:00+09:00") == 0
    assert trailkeep("check") == 0

    grants(spark, None, day(1), day(2), day(3)).createOrReplaceGlobalTempView(LOG)
    assert (
        trailkeep("run", *source_args, "--at", "2024-01-11", "--layers", "staging") == 0
    )
    assert trailkeep("reconcile") == 1
    assert trailkeep("run", "--layers", "mart") == 0
    assert trailkeep("backfill", *source_args, "--at", "2024-01-12") == 0
    assert trailkeep("compact") == 0
    assert "merged 3 batches" in capsys.readouterr().out
    assert trailkeep("reconcile") == 0
    assert trailkeep("check") == 1
    assert trailkeep("check", "--layers", "mart") == 0

    assert trailkeep("register") == 0
    assert "catalog is in-memory" in caplog.text
    mart_df = spark.table(f"audit_logs_archive.audit_{LOG}_archive")
    assert row_counts(mart_df, "created_on", "archived_at") == {
        (day(2), day(10)): 1,
        (day(3), day(11)): 1,
        (day(1), day(12)): 1,
        (None, day(12)): 1,
    }


def test_lookback_with_deduplication_archives_late_row_once(
    spark, trailkeep, tmp_path, capsys
):
    for batch, timestamps in enumerate([[day(2)], [day(1, 12), day(2)]]):
        grants(spark, *timestamps).write.parquet(f"{tmp_path}/{batch}/{LOG}.parquet")
        options = ["--lookback-hours", "24", "--deduplicate", "month"]
        assert trailkeep("run", "--parquet", f"{tmp_path}/{batch}", *options) == 0
    assert trailkeep("status", "--deduplicate", "month") == 0
    *_, watermark, staging_rows, mart_rows = capsys.readouterr().out.split()
    assert (watermark, staging_rows, mart_rows) == ("2024-01-02", "3", "2")


def test_failed_model_returns_exit_code_1(trailkeep, tmp_path, capsys):
    assert trailkeep("run", "--csv", f"{tmp_path}/nowhere") == 1
    assert "skipped" in capsys.readouterr().out


def test_staging_without_a_source_is_a_usage_error(trailkeep, capsys):
    with pytest.raises(SystemExit):
        trailkeep("run")
    assert "needs a source" in capsys.readouterr().err


def test_streaming_ingests_each_file_once(spark, trailkeep, tmp_path):
    for ts in (day(2), day(1)):
        grants(spark, ts).write.mode("append").parquet(f"{tmp_path}/{LOG}")
        assert trailkeep("stream", "--landing", str(tmp_path)) == 0
    mart_df = Archive(spark, f"{tmp_path}/archive").read(LOG)
    assert row_counts(mart_df, "created_on") == {day(1): 1, day(2): 1}


@pytest.mark.usefixtures("spark")
def test_freshness_lists_the_nine_logs_with_a_load_time(capsys):
    assert main(["freshness", "--parquet", sample_folder("sf0.001")]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 9


def test_job_writes_output(spark, tmp_path):
    path_args = ["--data", sample_folder("sf0.001"), "--output", f"{tmp_path}/result"]
    assert main(["job", "reports.workload.query_workload_daily", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_jobs_load_archive_and_report_on_custom_time_range(spark, tmp_path):
    grant = {"created_on": datetime(2030, 5, 20), "grantee_name": "A", "role": "R"}
    make_log_df(spark, LOG, [grant]).write.parquet(f"{tmp_path}/{LOG}.parquet")
    range_args = ["--since", "2030-05-01", "--until", "2030-06-10"]
    archive_path = f"{tmp_path}/archive"
    load_args = [
        "--data",
        str(tmp_path),
        "--target",
        archive_path,
        "--output",
        f"{tmp_path}/mart",
    ]
    assert main(["job", f"plans.monthly.archive_{LOG}", *range_args, *load_args]) == 0
    report_args = ["--archive", archive_path, "--output", f"{tmp_path}/holders"]
    with pytest.raises(SystemExit):
        main(["job", "reports.grants.role_holders_point_in_time", *report_args])
    assert (
        main(
            [
                "job",
                "reports.grants.role_holders_point_in_time",
                *range_args,
                *report_args,
            ]
        )
        == 0
    )
    assert row_counts(spark.read.parquet(f"{tmp_path}/holders"), "as_of") == {
        datetime(2030, 6, 1): 1
    }


@pytest.mark.parametrize("command", ["run --csv", "stream --format csv --landing"])
def test_csv_timestamps_with_offsets_are_archived_as_instants(
    spark, trailkeep, tmp_path, command
):
    (tmp_path / LOG).mkdir()
    header = ",".join(LOGS[LOG].columns)
    (tmp_path / LOG / "rows.csv").write_text(
        f"{header}\n01.01.1970 05:46 +0545,,R,USER,A,B\n"
    )
    timestamp_args = ["--zoned", "--time-format", "dd.MM.yyyy HH:mm xx"]
    assert trailkeep(*command.split(), str(tmp_path), *timestamp_args) == 0
    mart_df = Archive(spark, f"{tmp_path}/archive").read(LOG)
    assert row_counts(
        mart_df.selectExpr("unix_seconds(created_on)", "typeof(archived_at)")
    ) == {(60, "timestamp"): 1}
    (tmp_path / LOG / "misfit.csv").write_text(
        f"{header}\n2024-01-01 00:00,,R,USER,A,B\n"
    )
    assert trailkeep("run", "--csv", str(tmp_path), *timestamp_args) == 1


def test_audit_excludes_purged_activity(spark, tmp_path, capsys):
    logins = [
        {"event_id": 1, "event_timestamp": day(1), "user_name": user} for user in "AB"
    ]
    archive = Archive(spark, f"{tmp_path}/archive", map(MODELS.get, AUDITED_LOGS))
    archive.run(
        lambda log: make_log_df(spark, log, logins if log == "login_history" else [])
    )
    assert (
        main(
            ["purge", "--target", archive.root, "--before", "2024-01-02", "--hold", "B"]
        )
        == 0
    )
    assert (
        archive.mart("login_history").obsolete_folders()[0] in capsys.readouterr().out
    )
    assert (
        main(["audit", "--target", archive.root, "--output", f"{tmp_path}/audit"]) == 0
    )
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/audit"), "user_name", "logins"
    ) == {("B", 1): 1}
