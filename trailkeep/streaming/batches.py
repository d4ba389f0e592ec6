"""Micro-batch helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trailkeep.operators.joins import join_by_key
from trailkeep.tables import BatchTable

_ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
)


def for_each_batch(
    stream: DataFrame, func: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap `foreachBatch` to enable adaptive query execution, which joins need to handle skew."""

    def process_with_aqe(batch_df: DataFrame, batch_number: int) -> None:
        # A streaming query runs in a cloned session, so the caller's config is unaffected.
        for setting in _ADAPTIVE_SETTINGS:
            batch_df.sparkSession.conf.set(setting, True)
        func(batch_df, batch_number)

    return stream.writeStream.foreachBatch(process_with_aqe)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_batch_id(df: DataFrame, number: int) -> str:
    """Return `<query ID>/<number>`. A new checkpoint restarts numbering but gets a new query ID."""
    return f"{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{number}"


def read_matching_rows(
    table: BatchTable, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return stored rows that share a key with `rows`. The key must include `table.rising_id`.

    The result is exact for any IDs, and only a few batches are read if IDs increase over time. If
    `rows` is below Spark's broadcast threshold, those batches are scanned without a shuffle.
    """
    candidates = table.read_around(rows, table.rising_id)
    return join_by_key(
        candidates, rows.select(*key).distinct(), key, "semi", nulls_match=True
    )


def insert_if_absent(table: BatchTable, rows: DataFrame, key: Sequence[str]) -> int:
    """Append one row per key not yet in the table. Rows sharing a key must be exact duplicates."""
    new_rows = rows.distinct()
    if table.exists:
        existing_keys = read_matching_rows(table, rows, key).select(*key)
        new_rows = join_by_key(new_rows, existing_keys, key, "anti", nulls_match=True)
    return table.append(new_rows)


def append_batch_idempotently(
    table: BatchTable, batch_df: DataFrame, batch_number: int
) -> None:
    """Append a micro-batch unless already committed. The stream's state must match the table."""
    batch_id = get_batch_id(batch_df, batch_number)
    last_batch_id = table.state.stream_batch or ""
    if table.state.rows and batch_id.split("/")[0] != last_batch_id.split("/")[0]:
        raise ValueError(
            f"{table.path} can only be continued from the checkpoint that filled it"
        )
    if batch_id == last_batch_id:
        # The state store only advances if the batch is evaluated.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df.hint("rebalance"), stream_batch=batch_id)
