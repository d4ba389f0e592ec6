"""Tests for streaming jobs: late, duplicate and out-of-order rows, and crash recovery."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import row_counts, day, make_log_df
from trailkeep import LAYERS, MODELS, Archive
from trailkeep.sources.deliveries import read_deliveries
from trailkeep.streaming import drain
from trailkeep.streaming.alerts import FailedLoginAlerts
from trailkeep.streaming.archiving import (
    archive_deliveries,
    keep_distinct,
    keep_latest_sessions,
    open_latest_sessions,
)
from trailkeep.streaming.matching import ReadsByRole
from trailkeep.tables import BatchTable
from trailkeep.tables.ledger import Ledger


class LandingZone:
    """A landing directory where each delivery is one file, and therefore one micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = str(base_dir)
        self.target = f"{base_dir}/target"

    def deliver(self, log, rows):
        delivery_df = make_log_df(self.spark, log, rows, "visible_from").coalesce(1)
        delivery_df.write.mode("append").parquet(f"{self.folder}/{log}")

    def drain(self, job, *logs):
        streams = [
            read_deliveries(self.spark, self.folder, log, files_per_batch=1)
            for log in logs
        ]
        drain(job(*streams), f"{self.folder}/checkpoint")

    def crash(self, job, *logs, after_writing):
        """Fail the job right after a commit to the named table, so Spark must replay the batch."""
        original_add = Ledger.add

        def add_then_fail(ledger, entry):
            original_add(ledger, entry)
            if f"/{after_writing}/" in ledger.folder:
                raise OSError("the job died")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Ledger, "add", add_then_fail)
            self.drain(job, *logs)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_archives_rows_exactly_once_with_increasing_archived_at(spark, landing):
    log = "login_history"
    job = partial(archive_deliveries, model=MODELS[log], root=landing.target)
    batches = [[(1, day(5)), (1, day(5))], [(2, day(1)), (3, None)], [(4, day(5))]]
    for batch, layer in zip(batches, [*LAYERS, None], strict=True):
        landing.deliver(
            log, [{"event_id": id_, "event_timestamp": time} for id_, time in batch]
        )
        if layer:
            landing.crash(job, log, after_writing=layer)
        landing.drain(job, log)
    for layer in LAYERS:
        rows_by_archived_at = defaultdict(list)
        for row in (
            Archive(spark, landing.target).read(log, layer).sort("event_id").collect()
        ):
            rows_by_archived_at[row.archived_at].append(
                (row.event_id, row.event_timestamp)
            )
        assert [
            rows_by_archived_at[ts] for ts in sorted(rows_by_archived_at)
        ] == batches


def test_deduplicates_logins_across_all_batches(spark, landing):
    log = "login_history"
    job = partial(keep_distinct, log=log, path=landing.target)
    for ids in ([5, 5, 6], [], [7, 8], [8, 9], [1, 5]):
        landing.deliver(log, [{"event_id": event_id} for event_id in ids])
    landing.crash(job, log, after_writing="target")
    landing.drain(job, log)
    assert row_counts(BatchTable(spark, landing.target).read(), "event_id") == Counter(
        [1, 5, 6, 7, 8, 9]
    )


def test_tag_deduplication_is_null_safe(spark, landing):
    log = "tag_references"
    values = [None, "", "null", "é", "É", "e\N{COMBINING ACUTE ACCENT}"]
    for batch in (values[:2] * 2, values):
        landing.deliver(log, [{"tag_value": value} for value in batch])
    landing.drain(partial(keep_distinct, log=log, path=landing.target), log)
    assert row_counts(BatchTable(spark, landing.target).read(), "tag_value") == Counter(
        values
    )


def test_tag_deduplication_resumes_without_scanning_target(spark, landing, monkeypatch):
    log = "tag_references"
    job = partial(keep_distinct, log=log, path=landing.target)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_scan", None)
        for ids in ([1, 2], [2, 3]):
            landing.deliver(log, [{"tag_id": tag_id} for tag_id in ids])
            landing.crash(job, log, after_writing="target")
        landing.deliver(log, [{"tag_id": tag_id} for tag_id in (1, 3, 4)])
        landing.drain(job, log)
    assert row_counts(BatchTable(spark, landing.target).read(), "tag_id") == Counter(
        [1, 2, 3, 4]
    )
    with pytest.raises(StreamingQueryException, match="checkpoint that filled it"):
        drain(
            job(read_deliveries(spark, landing.folder, log)),
            f"{landing.folder}/another",
        )


def test_keep_distinct_rejects_mutable_logs(spark):
    with pytest.raises(ValueError, match="sessions change"):
        keep_distinct(spark.range(0), "sessions", "unused")


def test_ignores_stale_session_versions(spark, landing):
    def make_version(session_id, version_day, is_open):
        return {
            "session_id": session_id,
            "visible_from": day(version_day),
            "is_open": is_open,
        }

    job = partial(keep_latest_sessions, path=landing.target)
    landing.deliver("sessions", [make_version(1, 3, False), make_version(2, 1, True)])
    landing.crash(job, "sessions", after_writing="target")
    landing.deliver(
        "sessions",
        [make_version(1, 2, True), make_version(2, 2, None) | {"created_on": day(1)}],
    )
    landing.drain(job, "sessions")
    latest_df = open_latest_sessions(spark, landing.target).read()
    assert row_counts(latest_df, "session_id", "version_time", "is_open") == {
        (1, day(3), False): 1,
        (2, day(2), None): 1,
    }


def test_late_login_attempts_update_alerts(spark, landing):
    # Synthetic login attempts, using IP addresses reserved for documentation.
    rng = random.Random(8)
    attempts = [
        {
            "event_id": event_id,
            "event_timestamp": day(31, 23, 30) + timedelta(minutes=rng.randrange(60)),
            "client_ip": rng.choice(["192.0.2.1", "192.0.2.1", "192.0.2.2", None]),
            "user_name": rng.choice(["A", "B", "C", "D", None]),
            "is_success": rng.choice(["NO", "NO", "NO", "YES", None]),
        }
        for event_id in range(160)
    ]
    on_time_rows = sorted(
        attempts[:130], key=lambda attempt: attempt["event_timestamp"]
    )
    null_timestamp_row = {"event_id": 999, "is_success": "NO"}
    for batch in (
        on_time_rows[:70],
        on_time_rows[70:],
        [null_timestamp_row],
        attempts[120:],
    ):
        landing.deliver("login_history", batch)
    job = FailedLoginAlerts(landing.target)
    landing.crash(job.watch, "login_history", after_writing="failures")
    landing.drain(job.watch, "login_history")

    users_by_window = defaultdict(list)
    for attempt in attempts:
        event_time = attempt["event_timestamp"]
        if attempt["is_success"] == "NO" and attempt["client_ip"]:
            for offset_minutes in (event_time.minute % 5, event_time.minute % 5 + 5):
                window_key = (
                    event_time - timedelta(minutes=offset_minutes),
                    attempt["client_ip"],
                )
                users_by_window[window_key].append(attempt["user_name"])
    expected = [
        (*key, len(users), len(set(users) - {None}))
        for key, users in users_by_window.items()
    ]
    assert row_counts(job.alerts(spark).read()) == Counter(
        row for row in expected if row[2] >= 5
    )


@pytest.mark.parametrize("table", ["arrivals", "matches"])
def test_joins_queries_and_accesses_regardless_of_arrival_order(spark, landing, table):
    def query_row(query_id):
        return {"query_id": query_id, "role_name": f"role {query_id}"}

    def access_row(query_id, *object_names):
        accessed_objects = [None, *({"object_name": name} for name in object_names)]
        return {"query_id": query_id, "base_objects_accessed": accessed_objects}

    logs = ("query_history", "access_history")
    job = ReadsByRole(landing.target)
    deliveries = [
        (
            [query_row("a"), query_row("b")],
            [access_row("a", "X", "X"), access_row("c", "Y", None)],
        ),
        (
            [query_row("a"), query_row("c")],
            [access_row("a", "X", "Z"), access_row("b", "X")],
        ),
        ([query_row("d")], [access_row("e", "X"), {"query_id": "d"}]),
    ]
    for index, delivery in enumerate(deliveries):
        for log, rows in zip(logs, delivery, strict=True):
            landing.deliver(log, rows)
        if index == 1:
            landing.crash(job.watch, *logs, after_writing=table)
        else:
            landing.drain(job.watch, *logs)
    expected = [
        (query_id, name, f"role {query_id}")
        for query_id, name in ("aX", "aZ", "bX", "cY")
    ]
    actual = row_counts(
        job.matches(spark).read(), "query_id", "object_name", "role_name"
    )
    assert actual == Counter(expected)
