"""Tests for the operators that select and timestamp rows for an incremental load."""

import os
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    row_counts,
    day,
    count_files_read,
    final_plan,
    max_partition_fraction,
)
from trailkeep.functions.times import MICROSECOND
from trailkeep.operators.increments import (
    DEFAULT_WATERMARK,
    MissingColumnsError,
    filter_above_watermark,
    project_columns,
    stamp,
    unseen,
    get_rows_with_new_keys,
)
from trailkeep.session import create_local_dataframe


def times(spark, *values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "time timestamp_ntz"
    )


def write_with_fixed_mtime(path, *values):
    """Write a Parquet file with a fixed modification time to simulate a copied directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"time": pa.array(values, pa.timestamp("us"))}), path)
    os.utime(path, (1_700_000_000,) * 2)


def test_projection_is_case_insensitive_orders_columns_and_preserves_types(spark):
    source_df = spark.sql(
        "SELECT 1.50 AS CREDITS, 'x' AS extra, parse_json('[1]') AS `Role`"
    )
    assert project_columns(source_df, ["role", "credits"]).dtypes == [
        ("role", "variant"),
        ("credits", "decimal(3,2)"),
    ]


def test_projection_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="is_open, closed_reason"):
        project_columns(spark.range(1), ["id", "is_open", "closed_reason"])


def test_watermark_drops_late_equal_and_null_timestamps_and_keeps_duplicates(spark):
    above_watermark = day(2) + MICROSECOND
    source_df = times(spark, day(1), day(2), None, above_watermark, above_watermark)
    assert row_counts(filter_above_watermark(source_df, "time", day(2))) == {
        above_watermark: 2
    }


def test_missing_watermark_uses_default(spark):
    source_df = times(spark, DEFAULT_WATERMARK, DEFAULT_WATERMARK + MICROSECOND, None)
    assert row_counts(filter_above_watermark(source_df, "time", None)) == {
        DEFAULT_WATERMARK + MICROSECOND: 1
    }


def test_lookback_lowers_watermark_and_keeps_bound_exclusive(spark):
    source_df = times(spark, day(1), day(1, 1), day(2), None)
    filtered_df = filter_above_watermark(source_df, "time", day(2), timedelta(days=1))
    assert row_counts(filtered_df) == {day(1, 1): 1, day(2): 1}


def test_watermark_requires_timestamp_column(spark):
    with pytest.raises(TypeError, match="id must be a timestamp"):
        filter_above_watermark(spark.range(1), "id", None)


def test_skips_files_without_new_rows_regardless_of_mtime(spark, tmp_path):
    old_batches = [(day(1),), (day(2),), (None,), ()] * 3
    new_batches = [(day(1), day(3), day(3), None), (day(4),)]
    for i, values in enumerate([*old_batches, *new_batches]):
        write_with_fixed_mtime(tmp_path / f"100% größer {i}.parquet", *values)
    source_df = spark.read.parquet(str(tmp_path))
    filtered_df = filter_above_watermark(source_df, "time", day(2))
    # Allow one extra read, since an old file may happen to be grouped with a new one.
    assert len(new_batches) <= count_files_read(filtered_df) <= len(new_batches) + 1
    assert row_counts(filtered_df) == {day(3): 2, day(4): 1}
    assert "FileScan" not in final_plan(
        filter_above_watermark(source_df, "time", day(4))
    )


@pytest.mark.parametrize(
    "changing",
    [
        "time < localtimestamp()",
        "rand() < day(time)",
        "EXISTS (SELECT * FROM range(1))",
    ],
)
def test_nondeterministic_source_is_not_pruned_by_file_path(spark, tmp_path, changing):
    write_with_fixed_mtime(tmp_path / "old.parquet", day(1))
    write_with_fixed_mtime(tmp_path / "new.parquet", day(3))
    source_df = spark.read.parquet(str(tmp_path)).filter(changing)
    filtered_df = filter_above_watermark(source_df, "time", day(2))
    assert row_counts(filtered_df) == {day(3): 1}
    assert "file_path" not in final_plan(filtered_df)


def test_reads_new_rows_when_partition_location_changes_during_run(spark, tmp_path):
    write_with_fixed_mtime(tmp_path / "log" / "shard=1" / "rows.parquet", day(3))
    write_with_fixed_mtime(tmp_path / "log" / "shard=2" / "rows.parquet", day(4))
    spark.catalog.createTable("moving_log", str(tmp_path / "log"))
    spark.catalog.recoverPartitions("moving_log")
    filtered_df = filter_above_watermark(spark.table("moving_log"), "time", day(2))
    write_with_fixed_mtime(tmp_path / "compacted" / "rows.parquet", day(3))
    spark.sql(
        f"ALTER TABLE moving_log PARTITION (shard = 1) SET LOCATION '{tmp_path}/compacted'"
    )
    assert row_counts(filtered_df, "time") == {day(3): 1, day(4): 1}


@pytest.mark.parametrize(
    ("nulls_match", "expected"),
    [
        (False, {(2, None): 1, (2, ""): 1, (1, "A"): 2}),
        (True, {(2, ""): 1, (1, "A"): 2}),
    ],
)
def test_unseen_preserves_duplicates(spark, nulls_match, expected):
    schema = "id int, value string"
    archived_df = create_local_dataframe(
        spark, [(1, "a"), (2, None), (2, None)], schema
    )
    source_df = create_local_dataframe(
        spark, [(1, "a"), (1, "A")] * 2 + [(2, None), (2, "")], schema
    )
    assert row_counts(unseen(source_df, archived_df, nulls_match)) == expected


def test_unseen_does_not_downcast_archived_values(spark):
    archived_df = spark.sql("SELECT 1.5D AS value")
    source_df = spark.sql("SELECT 1 AS value")
    assert row_counts(unseen(source_df, archived_df, nulls_match=True)) == {1: 1}


def test_unseen_distributes_heavily_duplicated_row_across_partitions(spark):
    source_df = spark.range(300_000).selectExpr("IF(id <= 100000, 7, id) AS id")
    new_rows_df = unseen(source_df, spark.range(100_000, 299_999), nulls_match=True)
    assert row_counts(new_rows_df.groupBy("id").count()) == {
        (7, 100_001): 1,
        (299_999, 1): 1,
    }
    assert max_partition_fraction(new_rows_df) < 0.25


def test_rows_with_new_keys_are_deduplicated(spark):
    schema = "id int, value string"
    archived_df = create_local_dataframe(spark, [(1, "old"), (None, "old")], schema)
    source_df = create_local_dataframe(
        spark, [(1, "new"), (None, "new"), (2, "new"), (2, "new")], schema
    )
    assert row_counts(get_rows_with_new_keys(source_df, archived_df, ["id"])) == {
        (2, "new"): 1
    }


def test_stamp_appends_constant_utc_timestamp_column(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    stamped_df = stamp(
        spark.range(1000, numPartitions=4), datetime(2024, 1, 2, 0, 0, 0, 7, UTC)
    )
    assert stamped_df.columns == ["id", "archived_at"]
    assert row_counts(stamped_df, "archived_at") == {day(2, microsecond=7): 1000}
