"""Tests for append-only tables, keyed tables and catalog registration."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.types import DataType

from tests.support import row_counts, day, final_plan
from trailkeep.operators.schemas import LossyTypeError, merge_types
from trailkeep.session import create_local_dataframe
from trailkeep.tables import BatchTable, KeyedTable, Partitioning
from trailkeep.tables.catalog import register
from trailkeep.tables.ledger import Entry, Ledger

EVENT_SCHEMA = "id bigint, time timestamp_ntz"
VERSIONED_SCHEMA = "id bigint, time timestamp_ntz, value string, version int"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), rising_id="id")


def events(spark, *ids):
    return create_local_dataframe(
        spark, [(event_id, day(event_id)) for event_id in ids], EVENT_SCHEMA
    )


def keyed(spark, path, period="day"):
    return KeyedTable(spark, str(path), ["id"], Partitioning("time", period))


def test_batch_is_visible_only_after_commit(spark, table):
    table.write_batch(events(spark, 9))
    with pytest.raises(FileNotFoundError):
        BatchTable(spark, table.path).read()
    table.append(events(spark, 1, 2), run_at=day(5))
    table.write_batch(events(spark, 9))
    reopened = BatchTable(spark, table.path)
    assert reopened.state == table.state
    assert reopened.high_water("time") == day(2)
    assert row_counts(reopened.read(), "id") == {1: 1, 2: 1}


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(df) == 60_000
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        60_000,
        60_000,
    )


def test_rejects_conflicting_concurrent_write(spark, table):
    concurrent_writer = BatchTable(spark, table.path)
    table.append(events(spark, 1))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(events(spark, 2))
    assert row_counts(BatchTable(spark, table.path).read(), "id") == {1: 1}


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.append(events(spark, 1))
    snapshot_df = table.read()
    table.replace(events(spark, 2))
    assert row_counts(snapshot_df, "id") == {1: 1}
    assert row_counts(table.read(), "id") == {2: 1}


def test_read_from_prunes_batches_below_lower_bound(spark, table):
    table.append(events(spark, 1, 2))
    table.append(events(spark, 1, 3, 4))
    for column, lower_bound in (("id", 3), ("time", day(3))):
        recent_df = table.read_from(column, lower_bound)
        assert row_counts(recent_df, "id") == {3: 1, 4: 1}
        assert all(table.folders()[1] in path for path in recent_df.inputFiles())


def test_append_preserves_existing_column_types(spark, table):
    table.append(events(spark, 1))
    table.append(spark.sql("SELECT 2 AS ID"))
    with pytest.raises(LossyTypeError, match="id"):
        table.append(spark.sql("SELECT 'three' AS id"))
    assert table.read().dtypes == [("id", "bigint"), ("time", "timestamp_ntz")]
    assert row_counts(table.read()) == {(1, day(1)): 1, (2, None): 1}


@pytest.mark.parametrize(
    ("wide", "narrow"),
    [
        ("bigint", "int"),
        ("double", "int"),
        ("double", "float"),
        ("decimal(19, 0)", "bigint"),
        ("decimal(10, 2)", "decimal(9, 1)"),
        ("map<string, array<bigint>>", "map<string, array<smallint>>"),
    ],
)
def test_merge_types_allows_upcast_and_rejects_downcast(spark, wide, narrow):
    wide = DataType.fromDDL(wide)
    narrow = DataType.fromDDL(narrow)
    assert merge_types(wide, narrow) == wide
    with pytest.raises(LossyTypeError):
        merge_types(narrow, wide)


def test_finds_latest_entry_for_any_ledger_size(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for entry_number in range(20):
        assert ledger.latest().number == entry_number
        ledger.add(Entry(entry_number + 1))


def test_read_around_prunes_non_overlapping_batches(spark, table):
    for ids in ([1, 3], [5, 7], [9, 11], [13, 15]):
        table.append(events(spark, *ids))
    assert row_counts(
        table.read_around(events(spark, 2, 15, 20), "id"), "id"
    ) == Counter([1, 3, 13, 15])
    nearby_df = table.read_around(events(spark, 8), "time", timedelta(days=1))
    assert row_counts(nearby_df, "id") == Counter([5, 7, 9, 11])


def test_schema_evolution_adds_field_to_array_of_structs(spark, table):
    table.append(spark.sql("SELECT array(struct('old' AS name, 1 AS kept)) AS objects"))
    table.append(
        spark.sql("SELECT array(struct(2 AS added, 'new' AS name)) AS objects")
    )
    objects_df = table.read().selectExpr("inline(objects)")
    assert row_counts(objects_df, "name", "kept", "added") == {
        ("old", 1, None): 1,
        ("new", None, 2): 1,
    }


def test_compaction_preserves_rows_watermarks_and_progress(spark, table):
    for ids in ([1, 2, 3], [5], [4]):
        table.append(events(spark, *ids), day(9), "stream/7")
    large_batch_dir = table.folders()[0]
    assert table.compact(small_rows=3) == 2
    assert table.compact(small_rows=3) == 0
    assert table.folders()[:-1] == [large_batch_dir]
    assert (table.state.run_at, table.state.stream_batch) == (day(9), "stream/7")
    assert table.high_water("time") == day(5)
    assert row_counts(table.read(), "id") == Counter(range(1, 6))


def test_append_auto_compacts_small_batches(spark, table, monkeypatch):
    monkeypatch.setattr("trailkeep.tables.batches._MANY_SMALL_BATCHES", 3)
    for event_id in range(1, 8):
        assert table.append(events(spark, event_id)) == 1
        assert len(table.folders()) <= 3
    assert row_counts(table.read_from("id", 2), "id") == Counter(range(2, 8))


def test_upsert_matches_brute_force_with_null_keys_ties_and_partition_changes(
    spark, tmp_path
):
    rng = random.Random(1)
    timestamps = [None, *(day(n) for n in range(1, 7))]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice(timestamps),
            rng.choice([None, "", "a", "B", "é"]),
            rng.randrange(3),
        )
        for _ in range(90)
    ]
    for batch in (rows[:60], rows[60:62], rows[62:], rows[:60]):
        keyed(spark, tmp_path).upsert(
            create_local_dataframe(spark, batch, VERSIONED_SCHEMA), "version"
        )

    def sort_key(row):
        return [(value is not None, value) for value in (row[3], row[1], row[2])]

    expected = {row[0]: row for row in sorted(rows, key=sort_key)}
    assert row_counts(keyed(spark, tmp_path).read()) == Counter(expected.values())
    assert keyed(spark, tmp_path).state.rows == len(expected)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = keyed(spark, tmp_path)
    initial_df = create_local_dataframe(
        spark, [(1, day(1), "a", 1), (2, day(2), "b", 1)], VERSIONED_SCHEMA
    )
    assert table.upsert(initial_df, "version") == 2
    unaffected_dir = table.folders()[0]
    updates_df = create_local_dataframe(
        spark, [(2, day(3), "c", 2), (3, day(3), "d", 2)], VERSIONED_SCHEMA
    )
    assert table.upsert(updates_df, "version") == 1
    assert table.folders()[:-1] == [unaffected_dir]
    assert row_counts(table.read(), "id", "value") == {
        (1, "a"): 1,
        (2, "c"): 1,
        (3, "d"): 1,
    }
    with pytest.raises(ValueError, match="partitioning"):
        keyed(spark, tmp_path, "month").upsert(updates_df, "version")


def test_upsert_does_not_sort_aggregate_or_shuffle_unmatched_target_rows(
    spark, tmp_path
):
    table = keyed(spark, tmp_path)
    table.upsert(
        create_local_dataframe(
            spark, [(n, day(1), "a", 1) for n in range(50)], VERSIONED_SCHEMA
        ),
        "version",
    )
    _, merged_df = table.plan_upsert(
        create_local_dataframe(spark, [(7, day(1), "b", 2)], VERSIONED_SCHEMA),
        "version",
    )
    plan = final_plan(merged_df)
    last_branch = re.split(r"\n *\+- ", plan.partition("Union")[2], maxsplit=1)[1]
    passthrough_plan = last_branch.partition("FileScan")[0]
    assert "LeftAnti" in passthrough_plan
    assert not any(
        operator in passthrough_plan for operator in ("Sort", "Aggregate", "Exchange")
    )


def test_new_keys_are_appended_until_partition_reaches_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trailkeep.tables.keyed._MANY_PARTS", 3)
    table, dir_counts = keyed(spark, tmp_path), []
    for key in range(5):
        table.upsert(
            create_local_dataframe(spark, [(key, day(1), "a", 1)], VERSIONED_SCHEMA),
            "version",
        )
        dir_counts.append(len(table.folders()))
    assert dir_counts == [1, 2, 3, 1, 2]
    assert row_counts(table.read(), "id") == Counter(range(5))


def test_key_stays_unique_when_session_time_zone_changes(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path), ["time"], Partitioning("time"))
    for version, time_zone in enumerate(["Asia/Tokyo", "America/Los_Angeles"]):
        configure({"spark.sql.session.timeZone": time_zone})
        df = spark.sql(
            f"SELECT TIMESTAMP '2024-01-01 20:00:00Z' AS time, {version} AS version"
        )
        table.upsert(df, "version")
    assert row_counts(table.read(), "version") == {1: 1}


def test_catalog_reflects_appends_new_columns_and_rebuilds(spark, table):
    table.append(events(spark, 1))
    table.write_batch(events(spark, 9))
    register(table, "followed")
    assert row_counts(spark.sql("SELECT id FROM followed")) == {1: 1}
    table.append(events(spark, 2).selectExpr("*", "'x' AS note"))
    register(table, "followed")
    assert row_counts(spark.sql("SELECT id, note FROM followed")) == {
        (1, None): 1,
        (2, "x"): 1,
    }
    snapshot_df = table.read()
    table.replace(events(spark, 3))
    register(table, "followed")
    assert row_counts(spark.sql("SELECT id FROM followed")) == {3: 1}
    assert snapshot_df.count() == 2
    table.replace(spark.sql("SELECT 'four' AS id"))
    register(table, "followed")
    assert row_counts(spark.sql("SELECT * FROM followed")) == {"four": 1}


def test_catalog_reflects_upserts(spark, tmp_path):
    table = keyed(spark, tmp_path)
    for version in (1, 2):
        table.upsert(
            create_local_dataframe(
                spark, [(1, day(1), "a", version)], VERSIONED_SCHEMA
            ),
            "version",
        )
        register(table, "upserted")
        assert row_counts(spark.sql("SELECT version FROM upserted")) == {version: 1}


def test_register_does_not_overwrite_non_archive_table(spark, table):
    table.append(events(spark, 1))
    spark.sql(
        "CREATE TABLE taken (id bigint) USING parquet PARTITIONED BY (archive_part string)"
    )
    with pytest.raises(ValueError, match="not a table of an archive"):
        register(table, "taken")


def test_register_rejects_relative_path(spark):
    with pytest.raises(ValueError, match="absolute path"):
        register(BatchTable(spark, "somewhere"), "relative")


@pytest.mark.parametrize("keyed", [False, True])
def test_read_prunes_files_outside_time_range(spark, tmp_path, keyed):
    partitioning = Partitioning("time", "month")
    timestamps = [
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 3, 1),
        datetime(2024, 5, 9),
        None,
    ]
    for row in enumerate(timestamps):
        batch_df = create_local_dataframe(spark, [row], "id long, time timestamp_ntz")
        if keyed:
            (table := KeyedTable(spark, str(tmp_path), ["id"], partitioning)).upsert(
                batch_df, "time"
            )
        else:
            (
                table := BatchTable(spark, str(tmp_path), partitioning=partitioning)
            ).append(batch_df)
    expected_ids_by_range = {
        (timestamps[0], timestamps[1]): [0],
        (timestamps[1], None): [1, 2],
        (None, datetime.fromisoformat("2024-02-29 23:30-01:00")): [0, 1],
        (datetime(2024, 7, 1), None): [],
    }
    for time_range, expected_ids in expected_ids_by_range.items():
        actual_df = table.read(*time_range)
        assert sorted(row.id for row in actual_df.collect()) == expected_ids
        assert len(actual_df.inputFiles()) == len(expected_ids)
