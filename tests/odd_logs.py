"""Generate dirty and empty variants of the sample logs. All data quality issues are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq

from trailkeep.sources.logs import LOGS

# Only exact duplicates share a key. Key columns are never null, nor is any log's first ID column.
_KEY_COLUMNS = {
    "query_history": ["query_id"],
    "login_history": ["event_id"],
    "sessions": ["session_id", "visible_from"],
}
_NULL_FRACTION = 0.02
_DUPLICATE_FRACTION = 0.03


def write_dirty_logs(sample_dir: str, output_dir: str, seed: int = 0) -> None:
    """Copy the logs, adding nulls at any depth, duplicates and rows that differ in one column."""
    rng = random.Random(seed)
    for log in LOGS:
        table = pq.read_table(f"{sample_dir}/{log}.parquet")
        key_columns = _KEY_COLUMNS.get(log, [])
        rows = _inject_nulls(table.to_pylist(), key_columns, rng)
        duplicate_count = round(len(rows) * _DUPLICATE_FRACTION)
        if not key_columns:
            for row in rng.sample(rows, duplicate_count):
                column = rng.choice(table.column_names)
                rows.append(row | {column: rng.choice(rows)[column]})
        rows += rng.sample(rows, duplicate_count) + [rng.choice(rows)] * duplicate_count
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{output_dir}/{log}.parquet"
        )


def write_empty_logs(sample_dir: str, output_dir: str) -> None:
    for log in LOGS:
        schema = pq.read_schema(f"{sample_dir}/{log}.parquet")
        pq.write_table(schema.empty_table(), f"{output_dir}/{log}.parquet")


def _inject_nulls(
    rows: list[dict], key_columns: Sequence[str], rng: random.Random
) -> list[dict]:
    non_nullable = {*key_columns, "query_id", "visible_from"}
    dirty_rows = [
        {
            name: value if name in non_nullable else _nullify_randomly(value, rng)
            for name, value in row.items()
        }
        for row in rows
    ]
    if not key_columns:
        return dirty_rows
    first_row_by_key: dict[tuple, dict] = {}
    return [
        first_row_by_key.setdefault(tuple(row[name] for name in key_columns), row)
        for row in dirty_rows
    ]


def _nullify_randomly(value, rng: random.Random):
    if rng.random() < _NULL_FRACTION:
        return None
    if isinstance(value, list):
        return [_nullify_randomly(item, rng) for item in value]
    if isinstance(value, dict):
        return {name: _nullify_randomly(item, rng) for name, item in value.items()}
    return value
