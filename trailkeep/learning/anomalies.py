"""Per-user login anomaly scoring, to rank possible account takeovers.

A login has four features: time of day, IP address, client and authentication method. Each is scored
by the surprisal of its value, in bits, given the user's successful logins on earlier days:

    surprisal = -log2((logins with this value + its prevalence) / (logins + 1))

Prevalence is the fraction of all users who log in with the value, so a first login through the
office gateway scores lower than one from an address that nobody uses. Failed attempts and same-day
logins are excluded from the user's history, so an attacker can't lower the score by retrying. The
surprisal is shrunk towards 0 for users with little history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.session import materialize
from trailkeep.sources.capture import LogReader, open_logs

_LOGIN_COLUMNS = ("event_id", "event_timestamp", "user_name", "client_ip", "is_success")
_FEATURES = ("time", "address", "client", "authentication")
_HOURS_PER_BUCKET = 4

# Number of prior logins at which the surprisal gets a weight of 0.5.
_HISTORY_SHRINKAGE = 5


def score_login_anomalies(logins: DataFrame) -> DataFrame:
    """Return each login with its per-feature surprisals and their sum as `anomaly_score`.

    A null feature, or a login with a null user, scores 0. A login with a null timestamp is compared
    with the user's full history.
    """
    attempts = materialize(
        deduplicate_by_id(logins, *_LOGIN_COLUMNS, *_feature_columns())
    )
    attempts = attempts.withColumn("day", F.to_date("event_timestamp"))
    features = attempts.unpivot(
        [*_LOGIN_COLUMNS, "day"], list(_FEATURES), "trait", "value"
    )
    join_keys = ["user_name", "trait", "value", "day"]
    scored = join_by_key(
        features,
        _compute_surprisal(attempts, features),
        join_keys,
        "left",
        nulls_match=True,
    )
    surprisal = F.col("surprise")
    feature_scores = {
        f"{feature}_surprise": total(F.when(F.col("trait") == feature, surprisal))
        for feature in _FEATURES
    }
    return scored.groupBy(*_LOGIN_COLUMNS).agg(
        *(score.alias(name) for name, score in feature_scores.items()),
        sum(feature_scores.values()).alias("anomaly_score"),
    )


def _feature_columns() -> list[Column]:
    second_factor = F.coalesce("second_authentication_factor", F.lit(""))
    return [
        F.floor(F.hour("event_timestamp") / _HOURS_PER_BUCKET)
        .cast("string")
        .alias("time"),
        F.col("client_ip").alias("address"),
        F.col("reported_client_type").alias("client"),
        F.concat("first_authentication_factor", F.lit("+"), second_factor).alias(
            "authentication"
        ),
    ]


def _compute_surprisal(attempts: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the surprisal of each observed feature value per user and day."""
    non_null = features.dropna(subset=["user_name", "value"])
    value_counts = _count_prior_successes(
        non_null, ["user_name", "trait", "value"], "with_value"
    )
    user_totals = _count_prior_successes(attempts, ["user_name"], "in_all")
    counts = join_by_key(
        value_counts, user_totals, ["user_name", "day"], nulls_match=True
    )
    prior_logins = F.col("in_all")
    surprisal = F.log2((prior_logins + 1) / (F.col("with_value") + F.col("popularity")))
    weight = prior_logins / (prior_logins + _HISTORY_SHRINKAGE)
    return join_by_key(
        counts, _compute_value_prevalence(attempts, non_null), ["trait", "value"]
    ).select(
        "user_name", "trait", "value", "day", (weight * surprisal).alias("surprise")
    )


def _count_prior_successes(
    df: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Count successful logins on earlier days, per key and day. The window has one row per day."""
    daily_counts = df.groupBy(*keys, "day").agg(
        F.count_if(F.col("is_success") == "YES").alias(output_column)
    )
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("day"))
    return daily_counts.withColumn(
        output_column, F.sum(output_column).over(window) - F.col(output_column)
    )


def _compute_value_prevalence(attempts: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the fraction of users who log in with each value, smoothed so that it is never 0."""
    user_count = F.count_distinct(
        F.when(F.col("is_success") == "YES", F.col("user_name"))
    )
    (total_users,) = attempts.agg(user_count).first()
    return features.groupBy("trait", "value").agg(
        ((user_count + 1) / (total_users + 1)).alias("popularity")
    )


def login_anomaly_scores(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Score every login attempt. Review the highest-scoring successful logins first."""
    return score_login_anomalies(open_logs(spark, data).history("login_history"))
