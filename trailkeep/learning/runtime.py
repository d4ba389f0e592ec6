"""Predict statement runtimes, to identify unusually slow statements.

Runtime roughly follows a power law in the data scanned, with one multiplier for the query type and
one for the warehouse size. On a log scale this is a linear model. A single pass over the query log
computes the means and covariances per (type, size) group, which determine the slopes. The effects
of type, size and their interaction are then fitted to the residuals. Effects are stored in
DataFrames and applied with joins, so their cardinality is unlimited.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import moment
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.session import materialize, materialize_measuring
from trailkeep.sources.capture import LogReader, open_logs

_INPUT_COLUMNS = ("query_type", "warehouse_size", "bytes_scanned", "partitions_total")

# Each effect is fitted to the residuals of the preceding ones.
_EFFECT_KEYS = (("query_type",), ("warehouse_size",), ("query_type", "warehouse_size"))

# Shrinks effects and slopes towards 0, like a pseudo-count of statements with no effect.
_SHRINKAGE = 0.1

_MAX_LOG_MS = float(np.log(np.iinfo(np.int64).max))


@dataclass(frozen=True)
class RuntimeModel:
    """Log-linear model with an `intercept`, a slope per feature, and an `_effect` table per key."""

    intercept: float
    slopes: dict[str, float]
    effects: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, statements: DataFrame) -> "RuntimeModel":
        """Fit on the output of `get_timed_statements`. If it is empty, the model predicts 0."""
        features = _numeric_features()
        variables = [*features, "_label"]
        count = F.col("_statements")
        covariances = {
            f"_spread{a}{b}": F.covar_pop(a, b) for a, b in product(features, variables)
        }
        aggregates = {
            "_statements": F.count("*"),
            **{name: F.avg(name) for name in variables},
            **covariances,
        }
        group_stats = (
            statements.withColumns({**features, "_label": F.log1p("execution_time")})
            .groupBy(*_EFFECT_KEYS[-1])
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        weighted_sums = [
            F.sum(count),
            *(F.sum(count * F.col(name)) for name in (*variables, *covariances)),
        ]
        group_stats, (num_statements, *totals) = materialize_measuring(
            group_stats, F.array(*weighted_sums)
        )
        if not num_statements:
            return cls(0.0, {}, {})
        means = np.array(totals[: len(variables)]) / num_statements
        scatter_matrix = np.reshape(
            totals[len(variables) :], (len(features), len(variables))
        )
        slopes = np.linalg.solve(
            scatter_matrix[:, :-1] + _SHRINKAGE * np.eye(len(features)),
            scatter_matrix[:, -1],
        )
        slopes_by_feature = dict(zip(features, slopes.tolist(), strict=True))
        model = cls(float(means[-1] - slopes @ means[:-1]), slopes_by_feature, {})
        effect = F.sum(count * (F.col("_label") - F.col("_log_ms"))) / (
            F.sum(count) + _SHRINKAGE
        )
        for key in _EFFECT_KEYS:
            grouped = model._on_log_scale(group_stats).groupBy(*key)
            model.effects[key] = materialize(grouped.agg(effect.alias("_effect")))
        return model

    def predict(self, statements: DataFrame) -> DataFrame:
        """Add a `predicted_ms` column, which is finite and non-negative for any input values."""
        scored = self._on_log_scale(statements.withColumns(_numeric_features()))
        predicted = F.expm1(
            F.greatest(F.least("_log_ms", F.lit(_MAX_LOG_MS)), F.lit(0.0))
        )
        return scored.select(*statements.columns, predicted.alias("predicted_ms"))

    def _on_log_scale(self, df: DataFrame) -> DataFrame:
        """Add the `_log_ms` prediction. Null is its own category; unseen categories add 0."""
        terms = (slope * F.col(name) for name, slope in self.slopes.items())
        df = df.withColumn("_log_ms", sum(terms, F.lit(self.intercept)))
        for key, effects in self.effects.items():
            joined = join_by_key(df, effects, key, "left", nulls_match=True)
            adjusted = F.col("_log_ms") + F.coalesce("_effect", F.lit(0.0))
            df = joined.withColumn("_log_ms", adjusted).drop("_effect")
        return df


def get_timed_statements(queries: DataFrame) -> DataFrame:
    """Return deduplicated successful statements with a start time and a valid execution time."""
    valid_queries = queries.filter(
        (F.col("execution_status") == "SUCCESS")
        & F.col("start_time").isNotNull()
        & (F.col("execution_time") >= 0)
    )
    return deduplicate_by_id(
        valid_queries, "query_id", "start_time", "execution_time", *_INPUT_COLUMNS
    )


def _numeric_features() -> dict[str, Column]:
    log_bytes = F.log1p(F.greatest("bytes_scanned", F.lit(0)))
    log_partitions = F.log1p(F.greatest("partitions_total", F.lit(0)))
    bytes_missing = F.col("bytes_scanned").isNull().cast("double")
    return {
        "_log_bytes": log_bytes,
        "_log_partitions": log_partitions,
        "_scans": F.signum(log_bytes),
        # Use the partition count as a proxy when `bytes_scanned` is null.
        "_bytes_unknown": bytes_missing,
        "_partitions_instead": bytes_missing * log_partitions,
    }


def query_runtime_model(
    spark: SparkSession, data: str | LogReader, period: TimeRange = QUARTER
) -> DataFrame:
    """Train on statements before the period's last month, and predict runtimes for the rest."""
    statements = get_timed_statements(open_logs(spark, data).history("query_history"))
    is_training = F.col("start_time") < moment(period.last_month_start)
    predictions = RuntimeModel.fit(statements.filter(is_training)).predict(
        statements.filter(~is_training)
    )
    return predictions.select("query_id", "execution_time", "predicted_ms")
