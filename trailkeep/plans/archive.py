"""A two-layer log archive and the incremental runs that load it.

    source --new rows + archived_at--> staging/<log> --newer archived_at--> mart/<log>

Runs share no in-memory state. Each run opens the stored tables, reads its starting point from them,
and commits each batch atomically. An interrupted run can safely be retried with the same run time
or a later one.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import datetime
from functools import partial
from itertools import product
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailkeep.functions.times import MICROSECOND, to_naive_utc
from trailkeep.operators.increments import (
    ARCHIVED_AT,
    DEFAULT_WATERMARK,
    filter_not_above_watermark,
    project_columns,
    get_rows_with_new_keys,
)
from trailkeep.plans.models import MODELS, WatermarkStrategy, Model
from trailkeep.session import run_in_parallel
from trailkeep.sources import Source
from trailkeep.sources.logs import LOGS
from trailkeep.tables import BatchTable, KeyedTable, Table
from trailkeep.tables.catalog import register

logger = logging.getLogger(__name__)

STAGING = "staging"
MART = "mart"
LAYERS = (STAGING, MART)

# Catalog database and table name template for each layer.
DATABASES = {STAGING: "audit_logs_staging", MART: "audit_logs_archive"}
_TABLE_NAMES = {STAGING: "stg_{log}", MART: "audit_{log}_archive"}


class Outcome(NamedTuple):
    """The result of one run for one table. `rows_total` is set only if the status is 'ok'."""

    log_name: str
    layer: str
    run_at: datetime
    status: Literal["ok", "failed", "skipped"]
    rows_added: int = 0
    rows_total: int | None = None
    error: str | None = None


OUTCOME_SCHEMA = (
    "log_name string, layer string, run_at timestamp_ntz, status string, rows_added bigint, "
    "rows_total bigint, error string"
)

# Builds one table of a model and returns (rows added, total rows).
_LayerBuilder = Callable[[Model], tuple[int, int]]


class RunFailedError(RuntimeError):
    """Raised when at least one model in a run failed."""


def require_success(outcomes: list[Outcome]) -> list[Outcome]:
    """Return the outcomes unchanged, or raise `RunFailedError` if any of them failed."""
    errors = [
        f"{o.layer} {o.log_name}: {o.error}" for o in outcomes if o.status == "failed"
    ]
    if errors:
        raise RunFailedError("; ".join(errors))
    return outcomes


class Archive:
    """Manages the tables of `models` under `root`, building up to `threads` logs concurrently.

    If `publish` is set, each run also updates the catalog entries of the tables it built, using the
    database that `databases` maps each layer to.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        models: Iterable[Model] = MODELS.values(),
        threads: int = len(MODELS),
        publish: bool = False,
        databases: Mapping[str, str] = DATABASES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.models = {model.log: model for model in models}
        self.threads = threads
        self.publish = publish
        self.databases = databases

    def staging(self, log: str) -> BatchTable:
        """Open a log's staging table in its current state."""
        path = f"{self.root}/{STAGING}/{log}"
        return BatchTable(self.spark, path, partitioning=self.models[log].partitioning)

    def mart(self, log: str) -> BatchTable | KeyedTable:
        """Open a log's mart in its current state. A deduplicated mart is a separate table."""
        path = f"{self.root}/{MART}/{log}"
        dedup_config = self.models[log].deduplication
        if dedup_config is None:
            return BatchTable(
                self.spark, path, partitioning=self.models[log].partitioning
            )
        key = LOGS[log].key
        immutable_times = LOGS[log].immutable
        return KeyedTable(
            self.spark,
            f"{path}_deduplicated",
            key,
            dedup_config.partitioning,
            immutable_times,
        )

    def table(self, log: str, layer: str = MART) -> Table:
        """Open a log's table in the given layer."""
        _validate_layers([layer])
        return self.staging(log) if layer == STAGING else self.mart(log)

    def read(
        self,
        log: str,
        layer: str = MART,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read a log's archived rows, optionally limited to the time range [`since`, `until`).

        Both the time range and filters on `archived_at` prune non-matching files.
        """
        return self.table(log, layer).read(since, until)

    def catalog_name(self, log: str, layer: str = MART) -> str:
        """Return the qualified catalog name under which a log's table is published."""
        return f"{self.databases[layer]}.{_TABLE_NAMES[layer].format(log=log)}"

    def run(
        self,
        source: Source | None,
        run_at: datetime | None = None,
        layers: Collection[str] = LAYERS,
        full_refresh: bool = False,
    ) -> list[Outcome]:
        """Load the selected layers and return the outcome for each table.

        A missing staging table gets a full load from the source. An existing one is loaded using
        its model's incremental strategy. A mart loads staged rows with a newer `archived_at` than
        its own, so it needs no `source`. `full_refresh` rebuilds the selected layers from scratch.
        If a refresh of both layers is interrupted between them, the mart's next run completes it.

        `run_at` sets `archived_at` on staged rows and defaults to now. Repeating the latest run is
        a no-op, and an earlier run time is rejected. If a model fails, its table is left unchanged
        and its mart is skipped, while the other logs continue.
        """
        _validate_layers(layers)
        if source is None and STAGING in layers:
            raise ValueError("the staging layer needs a source")
        run_at = self._run_time(run_at)
        layers_to_rebuild = layers if full_refresh else ()
        steps = {
            STAGING: partial(
                self._stage, source=source, run_at=run_at, rebuilt=layers_to_rebuild
            ),
            MART: partial(self._fill_mart, rebuild=full_refresh),
        }
        return self._execute(
            {layer: steps[layer] for layer in LAYERS if layer in layers}, run_at
        )

    def backfill(self, source: Source, run_at: datetime | None = None) -> list[Outcome]:
        """Add one row for each source key that is missing from the archive.

        This recovers rows that arrived late, tied with the watermark or have a null timestamp. It
        compares keys across the whole log, so run it only occasionally, before those rows expire
        from the source.
        """
        run_at = self._run_time(run_at)
        backfill_step = partial(self._stage_missing, source=source, run_at=run_at)
        return self._execute({STAGING: backfill_step, MART: self._fill_mart}, run_at)

    def create_empty(self, source: Source) -> None:
        """Create any missing tables as empty tables, so that the next run is incremental."""
        for log, model in self.models.items():
            schema = model.stamp(
                project_columns(source(log), model.columns), DEFAULT_WATERMARK
            ).schema
            for table in (self.staging(log), self.mart(log)):
                if not table.exists:
                    table.create(schema)

    def register(self) -> None:
        """Register every existing table in the catalog under its `catalog_name`."""
        self._create_databases()
        for log, layer in product(self.models, LAYERS):
            if (table := self.table(log, layer)).exists:
                register(table, self.catalog_name(log, layer))

    def _create_databases(self) -> None:
        for database in self.databases.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def _build_and_publish(
        self, layer: str, step: _LayerBuilder, model: Model
    ) -> tuple[int, int]:
        counts = step(model)
        register(self.table(model.log, layer), self.catalog_name(model.log, layer))
        return counts

    def _run_time(self, run_at: datetime | None) -> datetime:
        if run_at is not None:
            return to_naive_utc(run_at)
        return max(self.staging(log).next_run_time() for log in self.models)

    def _execute(
        self, steps: dict[str, _LayerBuilder], run_at: datetime
    ) -> list[Outcome]:
        if self.publish:
            self._create_databases()
            steps = {
                name: partial(self._build_and_publish, name, steps[name])
                for name in steps
            }
        build = partial(_build_layers, steps=steps, run_at=run_at)
        outcomes_by_log = run_in_parallel(
            self.spark, build, self.models.values(), self.threads
        )
        return [outcome for outcomes in outcomes_by_log for outcome in outcomes]

    def _stage(
        self, model: Model, source: Source, run_at: datetime, rebuilt: Collection[str]
    ) -> tuple[int, int]:
        staging = self.staging(model.log)
        if _is_run_committed(staging, run_at):
            return 0, staging.state.rows
        source_df = source(model.log)
        batch_df = project_columns(source_df, model.columns)
        if STAGING in rebuilt or not staging.exists:
            # The mart compares `refreshed_at` with its own to detect that it must also rebuild.
            staging.start_over(refreshed_at=run_at if MART in rebuilt else None)
        else:
            batch_df = model.increment.new_rows(source_df, model.columns, staging)
        rows_added = staging.append(model.stamp(batch_df, run_at), run_at)
        return rows_added, staging.state.rows

    def _stage_missing(
        self, model: Model, source: Source, run_at: datetime
    ) -> tuple[int, int]:
        staging = self.staging(model.log)
        if _is_run_committed(staging, run_at):
            return 0, staging.state.rows
        source_df = project_columns(source(model.log), model.columns)
        if isinstance(strategy := model.increment, WatermarkStrategy):
            # A newer row would advance the watermark past changes the next run has yet to load.
            source_df = filter_not_above_watermark(
                source_df,
                strategy.time_column,
                staging.high_water(strategy.time_column),
            )
        missing_df = get_rows_with_new_keys(
            source_df, staging.read(), LOGS[model.log].key
        )
        rows_added = staging.append(model.stamp(missing_df, run_at), run_at)
        return rows_added, staging.state.rows

    def _fill_mart(self, model: Model, rebuild: bool = False) -> tuple[int, int]:
        staging = self.staging(model.log)
        mart = self.mart(model.log)
        mart_watermark = mart.state.run_at or DEFAULT_WATERMARK
        staging_watermark = staging.high_water(ARCHIVED_AT) or mart_watermark
        new_columns = set(staging.state.schema.names) - set(mart.state.schema.names)
        if (
            rebuild
            or not mart.exists
            or mart.state.refreshed_at != staging.state.refreshed_at
        ):
            batch_df = staging.read()
            mart.start_over(staging.state.refreshed_at)
        elif staging_watermark > mart_watermark or new_columns:
            batch_df = staging.read_from(ARCHIVED_AT, mart_watermark + MICROSECOND)
        else:
            return 0, mart.state.rows
        if model.deduplication is None:
            rows_added = mart.append(batch_df, staging_watermark)
        elif model.deduplication.complete_keys_only:
            rows_added = mart.upsert(
                batch_df.dropna(subset=mart.key), ARCHIVED_AT, staging_watermark
            )
        else:
            rows_added = mart.upsert(batch_df, ARCHIVED_AT, staging_watermark)
        return rows_added, mart.state.rows


def _build_layers(
    model: Model, steps: dict[str, _LayerBuilder], run_at: datetime
) -> list[Outcome]:
    outcomes: list[Outcome] = []
    for layer, step in steps.items():
        make_outcome = partial(Outcome, model.log, layer, run_at)
        if outcomes and outcomes[-1].status != "ok":
            outcomes.append(make_outcome("skipped"))
            continue
        try:
            outcomes.append(make_outcome("ok", *step(model)))
        except Exception as error:
            logger.exception("%s %s failed in the run of %s", layer, model.log, run_at)
            outcomes.append(
                make_outcome("failed", error=f"{type(error).__name__}: {error}")
            )
    return outcomes


def _is_run_committed(staging: BatchTable, run_at: datetime) -> bool:
    """Return whether this run is already committed.

    A run time before the latest run is rejected, because its rows would never reach the mart.
    """
    last_run_at = staging.state.run_at
    if last_run_at is not None and run_at < last_run_at:
        raise ValueError(
            f"the run time {run_at} lies before that of the latest run, {last_run_at}"
        )
    return run_at == last_run_at


def _validate_layers(layers: Collection[str]) -> None:
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be among {LAYERS}, not {layers!r}")
