"""Tests for archive runs using small, hand-written datasets."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import takewhile
from operator import ne
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_counts,
    day,
    count_files_read,
    final_plan,
    make_log_df,
    count_rows_read,
    sample_folder,
)
from trailkeep import LAYERS, MART, MODELS, STAGING, Archive, Capture, catalog_source
from trailkeep.functions.times import MICROSECOND, utc_now
from trailkeep.operators.checks import freshness
from trailkeep.operators.increments import DEFAULT_WATERMARK
from trailkeep.plans.archive import RunFailedError, require_success
from trailkeep.plans.quality import (
    open_check_history,
    compare_layers,
    not_null_checks,
    record_checks,
)
from trailkeep.plans.retention import purge
from trailkeep.sources.logs import LOGS
from trailkeep.tables.ledger import Ledger

FIRST, SECOND, THIRD = day(10), day(20), day(30)
SESSIONS = MODELS["sessions"]
TAGS = MODELS["tag_references"]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path), [SESSIONS])


@pytest.fixture
def showing(spark):
    """Return a factory that builds a source from (session_id, created_on[, is_open]) tuples."""

    def make_source(*sessions):
        columns = ("session_id", "created_on", "is_open")
        rows = [dict(zip(columns, row, strict=False)) for row in sessions]
        return lambda log: make_log_df(spark, log, rows if log == "sessions" else [{}])

    return make_source


def run(archive, source, run_at, **options):
    """Run the archive and return the number of rows added to each layer."""
    outcomes = require_success(archive.run(source, run_at, **options))
    return [outcome.rows_added for outcome in outcomes]


def get_archive_timestamps(archive, layer=MART):
    return row_counts(archive.read("sessions", layer), "session_id", "archived_at")


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def fail_before_ledger_commit(patch, layer):
    """Simulate a crash after a batch is written to `layer` but before the ledger commit."""
    original_add = Ledger.add

    def add_or_fail(ledger, entry):
        if f"/{layer}/" in ledger.folder:
            raise OSError("the job died")
        original_add(ledger, entry)

    patch.setattr(Ledger, "add", add_or_fail)


def test_only_initial_load_includes_null_event_times(archive, showing):
    assert run(archive, showing((1, day(2)), (2, None)), FIRST) == [2, 2]
    next_source = showing(
        (1, day(2)), (3, None), (4, day(2)), (5, day(1)), (6, day(3)), (6, day(3))
    )
    assert run(archive, next_source, SECOND) == [2, 2]
    assert get_archive_timestamps(archive) == {
        (1, FIRST): 1,
        (2, FIRST): 1,
        (6, SECOND): 2,
    }


def test_uses_default_watermark_when_all_event_times_are_null(archive, showing):
    run(archive, showing((1, None)), FIRST)
    run(archive, showing((1, None), (2, day(1))), SECOND)
    assert get_archive_timestamps(archive) == {(1, FIRST): 1, (2, SECOND): 1}


@pytest.mark.parametrize("made_by", ["create_empty", "an empty run"])
def test_load_into_empty_tables_is_incremental(archive, showing, made_by):
    if made_by == "create_empty":
        archive.create_empty(showing())
    else:
        run(archive, showing(), FIRST)
    assert archive.read("sessions").columns == [*SESSIONS.columns, "archived_at"]
    run(archive, showing((1, None), (2, day(1))), SECOND)
    assert get_archive_timestamps(archive) == {(2, SECOND): 1}


def test_session_close_updates_only_deduplicated_mart_with_lookback(
    spark, tmp_path, showing
):
    lookback_model = SESSIONS.with_lookback(timedelta(days=1)).deduplicated()
    for name, model, is_open in (
        ("plain", SESSIONS, True),
        ("careful", lookback_model, False),
    ):
        archive = Archive(spark, f"{tmp_path}/{name}", [model])
        run(archive, showing((1, day(1), True)), FIRST)
        run(archive, showing((1, day(1), False)), SECOND)
        assert row_counts(archive.read("sessions"), "is_open") == {is_open: 1}


def test_dropped_object_adds_new_tag_version(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), [TAGS])
    tag = {"tag_id": 1}
    for run_at, row in (
        (FIRST, tag),
        (SECOND, tag | {"object_deleted": day(15)}),
        (THIRD, tag),
    ):
        run(archive, {TAGS.log: make_log_df(spark, TAGS.log, [row])}.get, run_at)
    versions = row_counts(archive.read(TAGS.log), "object_deleted", "archived_at")
    assert versions == {(None, FIRST): 1, (day(15), SECOND): 1}


def test_change_detection_treats_new_column_as_null_in_existing_rows(spark, tmp_path):
    tags_df = make_log_df(
        spark, TAGS.log, [{"tag_id": 1}, {"tag_id": 2, "apply_method": "MANUAL"}]
    )
    run(
        Archive(spark, str(tmp_path), [TAGS.without("apply_method")]),
        lambda _: tags_df,
        FIRST,
    )
    assert run(Archive(spark, str(tmp_path), [TAGS]), lambda _: tags_df, SECOND) == [
        1,
        1,
    ]


def test_backfill_defers_newer_rows_to_next_run(spark, tmp_path):
    log = "grants_to_roles"
    archive = Archive(spark, str(tmp_path), [MODELS[log]])

    def make_source(**modified_days):
        rows = [
            {"name": name, "modified_on": day(n)} for name, n in modified_days.items()
        ]
        return {log: make_log_df(spark, log, rows)}.get

    run(archive, make_source(changed=2), FIRST)
    source = make_source(late=1, changed=3, new=4)
    require_success(archive.backfill(source, SECOND))
    run(archive, source, THIRD)
    assert row_counts(archive.read(log), "name", "archived_at") == Counter(
        [("changed", FIRST), ("late", SECOND), ("changed", THIRD), ("new", THIRD)]
    )
    assert [
        outcome.rows_added for outcome in require_success(archive.backfill(source))
    ] == [0, 0]


def test_every_log_supports_deduplicated_mart(spark, tmp_path):
    capture = Capture(spark, sample_folder("sf0.001"))
    full_lookback = timedelta(days=100_000)
    models = [
        model.with_lookback(full_lookback).deduplicated("year")
        for model in MODELS.values()
    ]
    archive = Archive(spark, str(tmp_path), models)
    key_counts = [
        capture.current(log).select(*LOGS[log].key).distinct().count() for log in MODELS
    ]
    assert run(archive, capture.current, FIRST)[1::2] == key_counts
    assert run(archive, capture.current, SECOND)[1::2] == [0] * len(key_counts)
    assert [archive.read(log).count() for log in MODELS] == key_counts


def test_mart_catches_up_without_source_and_preserves_archived_at(archive, showing):
    run(archive, showing((1, day(1))), FIRST, layers=[STAGING])
    run(archive, showing((2, day(2))), SECOND, layers=[STAGING])
    assert not archive.mart("sessions").exists
    staging_mtimes = get_file_mtimes(f"{archive.root}/{STAGING}")
    assert run(archive, None, THIRD, layers=[MART]) == [2]
    assert get_archive_timestamps(archive) == {(1, FIRST): 1, (2, SECOND): 1}
    assert get_file_mtimes(f"{archive.root}/{STAGING}") == staging_mtimes


def test_rerun_does_not_modify_files(archive, showing):
    run(archive, showing((1, day(1))), FIRST)
    mtimes_before = get_file_mtimes(archive.root)
    source = showing((1, day(1)), (2, day(2)))
    assert run(archive, source, FIRST) == [0, 0]
    assert run(archive, source, FIRST, layers=[STAGING], full_refresh=True) == [0]
    assert get_file_mtimes(archive.root) == mtimes_before


def test_rejects_out_of_order_run(archive, showing):
    run(archive, showing((1, day(1))), SECOND)
    with pytest.raises(RunFailedError, match="before that of the latest run"):
        run(archive, showing((2, day(2))), FIRST)


def test_archived_at_increases_despite_clock_skew(archive, showing):
    future_time = utc_now() + timedelta(days=1)
    run(archive, showing((1, day(1))), future_time)
    run(archive, showing((2, day(2))), None)
    assert get_archive_timestamps(archive) == {
        (1, future_time): 1,
        (2, future_time + MICROSECOND): 1,
    }


@pytest.mark.parametrize("layer", LAYERS)
def test_retried_run_loads_rows_exactly_once(archive, showing, monkeypatch, layer):
    sources = {
        FIRST: showing((1, day(1)), (2, None)),
        SECOND: showing((3, day(2)), (4, day(3))),
    }
    for run_at, source in sources.items():
        with monkeypatch.context() as patch:
            fail_before_ledger_commit(patch, layer)
            assert archive.run(source, run_at)[LAYERS.index(layer)].status == "failed"
        run(archive, source, run_at)
    assert get_archive_timestamps(archive) == {
        (1, FIRST): 1,
        (2, FIRST): 1,
        (3, SECOND): 1,
        (4, SECOND): 1,
    }
    assert get_archive_timestamps(archive, STAGING) == get_archive_timestamps(archive)


def test_full_refresh_rebuilds_both_layers_without_deleting_files(archive, showing):
    run(archive, showing((1, day(1)), (2, day(5))), FIRST)
    mtimes_before = get_file_mtimes(archive.root)
    run(archive, showing((1, day(1)), (3, None)), SECOND, full_refresh=True)
    run(archive, showing((4, day(2))), THIRD)
    assert get_archive_timestamps(archive) == {
        (1, SECOND): 1,
        (3, SECOND): 1,
        (4, THIRD): 1,
    }
    assert mtimes_before.items() <= get_file_mtimes(archive.root).items()


def test_next_run_completes_refresh_that_failed_before_mart_commit(
    archive, showing, monkeypatch
):
    run(archive, showing((1, day(1)), (2, day(1))), FIRST)
    with monkeypatch.context() as patch:
        fail_before_ledger_commit(patch, MART)
        archive.run(showing((2, day(1))), SECOND, full_refresh=True)
    run(archive, showing((3, day(2))), THIRD)
    assert (
        get_archive_timestamps(archive)
        == get_archive_timestamps(archive, STAGING)
        == {(2, SECOND): 1, (3, THIRD): 1}
    )
    assert run(archive, None, THIRD, layers=[MART]) == [0]


@pytest.mark.parametrize("model", [SESSIONS, TAGS], ids=["by time", "by unseen rows"])
@pytest.mark.parametrize(
    ("stored", "offered", "column"),
    [
        ("1L", "1.9D", "value"),
        ("0.00BD", "0.004999BD", "value"),
        ("array(struct(1L AS n))", "array(struct(1.9D AS n))", "value.n"),
        ("struct(0.00BD AS n)", "struct(0.004999BD AS n)", "value.n"),
    ],
)
def test_lossy_type_change_fails_model(spark, tmp_path, model, stored, offered, column):
    def make_source(value, year):
        return lambda _: spark.sql(
            f"SELECT TIMESTAMP_NTZ '{year}' created_on, {value} value"
        )

    archive = Archive(
        spark, str(tmp_path), [replace(model, columns=("created_on", "value"))]
    )
    run(archive, make_source(stored, 2022), FIRST)
    mtimes_before = get_file_mtimes(archive.root)
    staging, mart = archive.run(make_source(offered, 2023), SECOND)
    assert (staging.status, mart.status) == ("failed", "skipped")
    assert f"{column} is stored as" in staging.error
    assert get_file_mtimes(archive.root) == mtimes_before


def test_reads_prune_partitions_by_archived_at_and_event_date(spark, tmp_path, showing):
    archive = Archive(spark, str(tmp_path), [SESSIONS], publish=True)
    run(archive, showing((1, day(1)), (2, day(2, 12)), (3, None)), FIRST)
    run(archive, showing((4, day(3)), (5, day(4))), SECOND + MICROSECOND)
    table_name = archive.catalog_name("sessions")
    batch_filter = "archived_at = '2024-01-20 00:00:00.000001'"
    assert spark.table(table_name).columns == [*SESSIONS.columns, "archived_at"]
    for df, expected in [
        (spark.table(table_name), [1, 2, 3, 4, 5]),
        (spark.table(table_name).filter(batch_filter), [4, 5]),
        (
            spark.table(f"{table_name}_partitioned").filter(
                "event_date < '2024-01-02'"
            ),
            [1],
        ),
        (archive.read("sessions").filter(batch_filter), [4, 5]),
        (archive.read("sessions").filter("event_date = '2024-01-04'"), [5]),
        (archive.read("sessions", since=day(2, 12), until=day(4)), [2, 4]),
    ]:
        assert row_counts(df, "session_id") == Counter(expected)
        assert count_files_read(df) == len(expected)


def test_ltz_archived_at_is_independent_of_session_time_zone(
    spark, tmp_path, showing, configure
):
    model = replace(SESSIONS, stamp_type="timestamp_ltz")
    archive = Archive(spark, str(tmp_path), [model], publish=True)
    for time_zone, run_number in (("Asia/Tokyo", 1), ("America/Los_Angeles", 2)):
        configure({"spark.sql.session.timeZone": time_zone})
        assert run(
            archive, showing((run_number, day(run_number))), day(run_number)
        ) == [1, 1]
    for mart_df in (
        archive.read("sessions"),
        spark.table(archive.catalog_name("sessions")),
    ):
        assert row_counts(mart_df.select(F.unix_seconds("archived_at"))) == {
            1704067200: 1,
            1704153600: 1,
        }


def test_purge_retains_users_on_hold_and_preserves_watermark(spark, tmp_path):
    rows = [(1, day(1), "A"), (2, day(1), "HELD"), (3, day(2), None), (4, None, "A")]
    columns = ("session_id", "created_on", "user_name")
    sessions_df = make_log_df(
        spark, "sessions", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    archive = Archive(spark, str(tmp_path), [SESSIONS.deduplicated()])
    run(archive, lambda _: sessions_df, FIRST)
    mtimes_before = get_file_mtimes(archive.root)
    report_df, obsolete_paths = purge(archive, day(5), ["HELD"])
    assert row_counts(report_df, "rows_purged", "rows_held") == {(2, 1): 2}
    assert (
        mtimes_before.items() <= (mtimes_after := get_file_mtimes(archive.root)).items()
    )
    active_paths = [
        str(path)
        for path in mtimes_after
        if not str(path).startswith(tuple(obsolete_paths))
    ]
    retained_df = spark.read.parquet(
        *(path for path in active_paths if path.endswith(".parquet"))
    )
    assert row_counts(retained_df, "session_id") == {2: 2, 4: 2}
    assert row_counts(purge(archive, day(5), ["HELD"]).account, "rows_purged") == {0: 2}
    assert get_file_mtimes(archive.root) == mtimes_after
    assert run(archive, lambda _: sessions_df, SECOND) == [0, 0]


def test_deduplication_and_backfill_preserve_distinct_access_records(
    spark, tmp_path, odd_logs
):
    log = "access_history"
    capture = Capture(spark, odd_logs)
    history_df = capture.history(log).select(*LOGS[log].columns)
    latest_df = history_df.orderBy(F.desc("query_start_time")).limit(1)
    archive = Archive(spark, str(tmp_path), [MODELS[log].deduplicated("year")])
    archive.models[log] = replace(archive.models[log], period="year")
    run(archive, lambda _: latest_df, FIRST)
    require_success(archive.backfill(capture.history, SECOND))
    for layer in LAYERS:
        assert archive.read(log, layer).count() == history_df.distinct().count()


def test_staging_only_refresh_duplicates_rows_in_mart(archive, showing):
    run(archive, showing((1, day(1))), FIRST)
    run(archive, showing((1, day(1))), SECOND, layers=[STAGING], full_refresh=True)
    run(archive, None, SECOND, layers=[MART])
    assert get_archive_timestamps(archive) == {(1, FIRST): 1, (1, SECOND): 1}
    comparison = row_counts(compare_layers(archive), "archived_at", "same_rows")
    assert comparison == {(FIRST, None): 1, (SECOND, True): 1}


@pytest.mark.parametrize("seed", range(2))
def test_random_runs_refreshes_and_crashes_match_reference_model(
    archive, showing, seed
):
    rng, staging, mart, refresh_pending = random.Random(seed), [], [], False
    archive.create_empty(showing())
    for step in range(1, 15):
        event_times = [None, *(day(1, hour) for hour in range(step, step + 4))]
        source_rows = [
            (rng.randrange(9), rng.choice(event_times)) for _ in range(rng.randrange(5))
        ]
        layers, full_refresh = (
            rng.choice([LAYERS, LAYERS, [STAGING], [MART]]),
            rng.random() < 0.25,
        )
        failing_layer = rng.choice([None, None, None, *LAYERS])
        with pytest.MonkeyPatch.context() as patch:
            if failing_layer:
                fail_before_ledger_commit(patch, failing_layer)
            archive.run(showing(*source_rows), day(step), layers, full_refresh)

        committed_layers = list(takewhile(partial(ne, failing_layer), layers))
        if STAGING in committed_layers:
            watermark = max(
                (ts for _, ts, _ in staging if ts), default=DEFAULT_WATERMARK
            )
            loaded_rows = [
                row
                for row in source_rows
                if full_refresh or (row[1] is not None and row[1] > watermark)
            ]
            staging = ([] if full_refresh else staging) + [
                (*row, day(step)) for row in loaded_rows
            ]
            refresh_pending |= full_refresh and MART in layers
        if MART in committed_layers:
            watermark = max(
                (archived_at for *_, archived_at in mart), default=DEFAULT_WATERMARK
            )
            new_rows = [row for row in staging if row[2] > watermark]
            mart, refresh_pending = (
                staging if full_refresh or refresh_pending else mart + new_rows
            ), False
        for layer, expected in zip(LAYERS, (staging, mart), strict=True):
            actual_df = archive.read("sessions", layer)
            assert row_counts(
                actual_df, "session_id", "created_on", "archived_at"
            ) == Counter(expected)


def test_failed_refresh_preserves_existing_rows(archive, showing):
    source = showing((1, day(1)))
    run(archive, source, FIRST)
    failing_df = (
        source("sessions").repartition(2).filter(F.assert_true(F.rand() > 1).isNull())
    )
    outcomes = archive.run(lambda _: failing_df, SECOND, full_refresh=True)
    assert [outcome.status for outcome in outcomes] == ["failed", "skipped"]
    assert (
        get_archive_timestamps(archive, STAGING)
        == get_archive_timestamps(archive)
        == {(1, FIRST): 1}
    )


def test_missing_column_fails_only_affected_model(spark, tmp_path, showing):
    archive = Archive(spark, str(tmp_path), [SESSIONS, TAGS])
    source = showing((1, day(1)))
    outcomes = archive.run(lambda log: source(log).drop("is_open"), FIRST)
    assert [outcome.status for outcome in outcomes] == ["failed", "skipped", "ok", "ok"]
    assert "is_open" in outcomes[0].error
    assert not get_file_mtimes(archive.staging("sessions").path)


def test_both_layers_handle_added_and_dropped_columns(spark, tmp_path, showing):
    model_versions = (
        SESSIONS.without("is_open"),
        SESSIONS,
        SESSIONS.without("is_open"),
    )
    for run_number, model in enumerate(model_versions, start=1):
        archive = Archive(spark, str(tmp_path), [model])
        run(archive, showing((run_number, day(run_number), True)), day(10 + run_number))
    for layer in LAYERS:
        df = archive.read("sessions", layer)
        assert row_counts(df, "session_id", "is_open") == {
            (1, None): 1,
            (2, True): 1,
            (3, None): 1,
        }


def test_new_column_propagates_to_mart_without_new_rows(spark, archive, showing):
    source = showing((1, day(1), True))
    run(Archive(spark, archive.root, [SESSIONS.without("is_open")]), source, FIRST)
    assert run(archive, source, SECOND) == [0, 0]
    assert row_counts(archive.read("sessions"), "is_open") == {None: 1}


def test_session_time_zone_change_preserves_ltz_timestamps_and_variants(
    spark, tmp_path, configure
):
    model = replace(
        SESSIONS, columns=("session_id", "created_on", "client_environment")
    )
    archive = Archive(spark, str(tmp_path), [model])
    for time_zone, hours, run_at in (
        ("Asia/Tokyo", 2, FIRST),
        ("America/Los_Angeles", 4, SECOND),
    ):
        configure({"spark.sql.session.timeZone": time_zone})
        source_df = spark.range(hours).selectExpr(
            "id AS SESSION_ID",
            "timestamp_seconds(1704067200 + id * 3600) AS CREATED_ON",
            "parse_json(concat('[', id, ']')) AS CLIENT_ENVIRONMENT",
        )
        assert run(archive, {"sessions": source_df}.get, run_at) == [2, 2]
        assert (
            freshness(source_df, "created_on", day(1, hours)).first().lag_seconds
            == 3600
        )
    mart_df = archive.read("sessions")
    assert [dtype for _, dtype in mart_df.dtypes] == [
        "bigint",
        "timestamp",
        "variant",
        "timestamp_ntz",
    ]
    assert row_counts(mart_df.select(F.to_json("client_environment"))) == {
        f"[{n}]": 1 for n in range(4)
    }


def test_incremental_load_pushes_down_watermark_filter_without_shuffle(
    spark, archive, showing, tmp_path
):
    run(archive, showing((1, day(1))), FIRST, layers=[STAGING])
    showing((1, day(1)), (2, day(2)))("sessions").write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    staging = archive.staging("sessions")
    plan = final_plan(SESSIONS.increment.new_rows(source_df, SESSIONS.columns, staging))
    assert "GreaterThan(created_on,2024-01-01T00:00)" in plan
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_incremental_load_reads_only_event_time_from_old_files(
    spark, tmp_path, showing, kind
):
    model = replace(SESSIONS, columns=("session_id", "created_on"))
    archive = Archive(spark, str(tmp_path), [model])
    source_dir = tmp_path / "sessions.parquet"
    run(archive, showing((0, day(2))), FIRST)
    # The old files deliberately store session_id as a string, so reading it would fail the run.
    rows = [("unreadable", day(1))] * 9 + [(1, day(3)), (2, day(1)), (3, day(4))]
    source_dir.mkdir()
    for age, (session_id, created_on) in enumerate(reversed(rows)):
        path = source_dir / f"{age:02}.parquet"
        pq.write_table(
            pa.table({"session_id": [session_id], "created_on": [created_on]}), path
        )
        os.utime(path, (1_700_000_000 - age,) * 2)
    if kind == "folder":
        source = Capture(spark, str(tmp_path)).at(SECOND)
    else:
        spark.sql("CREATE DATABASE aged")
        spark.catalog.createTable("aged.sessions", str(source_dir))
        source = catalog_source(spark, "aged")
    assert run(archive, source, SECOND) == [2, 2]
    assert run(archive, source, THIRD) == [0, 0]
    assert row_counts(archive.read("sessions")) == Counter(
        [(0, day(2), FIRST), (1, day(3), SECOND), (3, day(4), SECOND)]
    )


@pytest.mark.parametrize("options", [{"layers": []}, {"layers": ["marts"]}, {}])
def test_run_requires_valid_layers_and_source_for_staging(archive, options):
    with pytest.raises(ValueError, match="layer"):
        archive.run(None, FIRST, **options)


def test_checks_count_nulls_across_runs_and_persist_results(archive, showing, caplog):
    run(archive, showing((1, None), (None, None), (2, day(1))), FIRST)
    run(archive, showing((None, day(2)), (None, day(3))), SECOND)
    assert row_counts(
        record_checks(archive), "layer", "column_name", "failures", "passed"
    ) == {
        (STAGING, "session_id", 3, False): 1,
        (STAGING, "created_on", 2, False): 1,
        (MART, "archived_at", 0, True): 1,
    }
    assert "staging sessions.session_id, nulls: 3" in caplog.text
    assert record_checks(archive, [MART]).count() == 1
    assert open_check_history(archive).state.rows == 4


def test_checks_scan_only_data_that_may_contain_nulls(archive, showing, configure):
    # Adaptive execution would hide the scans below a shuffle from `count_rows_read`.
    configure({"spark.sql.adaptive.enabled": "false"})
    valid_rows = [(session_id, day(1)) for session_id in range(100)]
    run(archive, showing(*valid_rows, (1, None), (None, None), (None, day(2))), FIRST)
    check_count, invalid_row_count = 3, 3
    assert count_rows_read(not_null_checks(archive)) == check_count + invalid_row_count


@pytest.mark.parametrize("deduplicated", [False, True])
def test_checks_count_duplicates_and_rows_that_predate_column(
    spark, tmp_path, showing, deduplicated
):
    def make_archive(*models):
        configured_models = [
            model.deduplicated() if deduplicated else model for model in models
        ]
        return Archive(spark, str(tmp_path), configured_models)

    run(
        make_archive(SESSIONS.without("session_id")),
        showing((1, day(1))),
        FIRST,
        layers=[STAGING],
    )
    archive = make_archive(replace(SESSIONS, period="year"), TAGS)
    null_time_df = showing((None, None), (None, None), (2, None))("sessions")
    archive.staging("sessions").append(SESSIONS.stamp(null_time_df, SECOND), SECOND)
    run(archive, showing((3, day(2)), (None, day(2)), (None, day(2))), THIRD)
    assert row_counts(
        not_null_checks(archive), "log_name", "column_name", "failures"
    ) == {
        ("sessions", "session_id", 5): 1,
        ("sessions", "created_on", 3): 1,
        ("sessions", "archived_at", 0): 1,
        (TAGS.log, "tag_name", 1): 1,
        (TAGS.log, "archived_at", 0): 1,
    }


def test_checks_pass_on_empty_tables_and_detect_null_archived_at(spark, tmp_path):
    log = "login_history"
    archive = Archive(spark, str(tmp_path), [MODELS[log]])
    logins_df = make_log_df(spark, log, [{"event_timestamp": day(1)}, {"event_id": 1}])
    archive.create_empty(lambda _: logins_df)
    assert row_counts(not_null_checks(archive), "failures", "passed") == {(0, True): 4}
    null_archived_at_df = logins_df.withColumn(
        "archived_at", F.lit(None).cast("timestamp_ntz")
    )
    for layer in LAYERS:
        archive.table(log, layer).append(null_archived_at_df)
    assert row_counts(not_null_checks(archive), "column_name", "failures") == {
        ("event_id", 1): 1,
        ("event_timestamp", 1): 1,
        ("archived_at", 2): 2,
    }


def test_all_27_checks_fail_on_uninitialized_archive(spark, tmp_path):
    report_df = not_null_checks(Archive(spark, str(tmp_path)))
    assert row_counts(report_df, "layer", "failures", "passed") == {
        (STAGING, None, False): 17,
        (MART, None, False): 10,
    }


def test_reconciliation_detects_modified_and_missing_batches(archive, showing):
    run(archive, showing((1, day(1))), FIRST)
    run(archive, showing((2, day(2))), SECOND, layers=[STAGING])
    staged_df = archive.staging("sessions").read_from("archived_at", SECOND)
    swapped_df = staged_df.withColumns(
        {"access_time": staged_df.created_on, "created_on": staged_df.access_time}
    )
    archive.mart("sessions").append(swapped_df, SECOND)
    run(archive, showing((3, day(3))), THIRD, layers=[STAGING])
    assert row_counts(compare_layers(archive).drop("log_name")) == {
        (FIRST, 1, 1, True): 1,
        (SECOND, 1, 1, False): 1,
        (THIRD, 1, 0, False): 1,
    }
