"""Tests for reading logs from captures, plain exports and unloaded CSV files."""

import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import row_counts, day, make_log_df, sample_folder
from trailkeep import Capture, catalog_source
from trailkeep.operators.increments import filter_above_watermark
from trailkeep.sources.logs import LOGS
from trailkeep.sources.unloaded import unload, open_unloaded_source

HEADER = ",".join(LOGS["grants_to_users"].columns)


def test_declared_schemas_match_sample_logs(spark):
    capture = Capture(spark, sample_folder("sf0.001"))
    for log in LOGS.values():
        assert capture.current(log.name).schema == log.schema()


def test_visibility_interval_includes_start_and_excludes_end(spark, tmp_path):
    intervals = {
        1: (day(1), day(2)),
        2: (day(2), None),
        3: (day(3), None),
        4: (day(1), day(3)),
    }
    rows = [
        {"session_id": session_id, "visible_from": start, "visible_to": end}
        for session_id, (start, end) in intervals.items()
    ]
    sessions_df = make_log_df(spark, "sessions", rows, "visible_from", "visible_to")
    sessions_df.write.parquet(f"{tmp_path}/sessions.parquet")
    capture = Capture(spark, str(tmp_path))
    assert row_counts(capture.shown("sessions", day(2)), "session_id") == {2: 1, 4: 1}
    assert row_counts(capture.current("sessions"), "session_id") == {2: 1, 3: 1}


def test_export_without_visibility_columns_returns_all_rows(spark, tmp_path):
    make_log_df(spark, "sessions", [{}]).write.parquet(f"{tmp_path}/sessions.parquet")
    capture = Capture(spark, str(tmp_path))
    assert (
        capture.shown("sessions", day(1)).count()
        == capture.current("sessions").count()
        == 1
    )


def test_catalog_source_reads_externally_added_files(spark, tmp_path):
    spark.sql("CREATE DATABASE growing")
    spark.sql(
        f"CREATE TABLE growing.sessions (id bigint) USING parquet LOCATION '{tmp_path}'"
    )
    source = catalog_source(spark, "growing")
    for file_count in range(1, 21):
        pq.write_table(
            pa.table({"id": [file_count]}), tmp_path / f"{file_count}.parquet"
        )
        assert source("sessions").count() == file_count
        assert source("sessions").columns == ["id"]


def test_csv_unload_round_trip_preserves_values(spark, tmp_path):
    # Generate strings from characters that commonly break CSV parsing.
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "😀",
        "\0",
    ]
    tokens.append("\N{ZERO WIDTH NO-BREAK SPACE}")
    rng = random.Random(7)
    strings = [None, "", "null", "\\N", "007", '""', "x" * 300_000, *tokens]
    strings += [
        "".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(2000)
    ]
    timestamps = [None, day(1, microsecond=1), datetime(1, 1, 1), datetime.max]
    doubles = [None, 0.1 + 0.2, 5e-324, float("inf")]
    rows = [
        {
            "query_id": query_id,
            "query_text": rng.choice(strings[:6] + strings[7:]),
            "start_time": rng.choice(timestamps),
            "bytes_scanned": rng.choice([None, -(2**63)]),
            "credits_used_cloud_services": rng.choice(doubles),
        }
        for query_id in strings
    ]
    unload(
        make_log_df(spark, "query_history", [*rows, {}]),
        str(tmp_path),
        "query_history",
        100,
    )
    loaded_df = open_unloaded_source(spark, str(tmp_path))("query_history")
    expected = [*(tuple(row.values()) for row in rows), (None,) * len(rows[0])]
    assert row_counts(loaded_df, *rows[0]) == Counter(expected)


# Synthetic, intentionally malformed CSV files.
@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\nyesterday,,READER,USER,ANN,ADMIN\n",
        f"{HEADER}\n2020-01-01T00:00:00.000000,never,READER,USER,ANN,ADMIN\n",
        f"{HEADER}\n,READER,USER,ANN,ADMIN\n",
        f"{HEADER}\n,,READER,USER,ANN,ADMIN,surplus\n",
        f'{HEADER}\n,,"READ"ER,USER,ANN,ADMIN\n',
        f"{HEADER.replace('role', 'part')}\n,,READER,USER,ANN,ADMIN\n",
    ],
    ids=[
        "bad mark",
        "bad value",
        "too few fields",
        "too many fields",
        "stray quote",
        "bad header",
    ],
)
def test_malformed_csv_fails_even_if_watermark_would_exclude_record(
    spark, tmp_path, content
):
    (tmp_path / "grants_to_users").mkdir()
    (tmp_path / "grants_to_users" / "rows.csv").write_text(content)
    grants_df = open_unloaded_source(spark, str(tmp_path))("grants_to_users")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        filter_above_watermark(grants_df, "created_on", day(1)).select(
            F.struct("*")
        ).collect()
