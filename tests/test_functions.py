"""Tests for string and timestamp column expressions."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from trailkeep.functions.times import (
    epoch_micros,
    micros_between,
    moment,
    time_bucket_index,
)
from trailkeep.session import create_local_dataframe


def evaluate(spark, expr_fn, texts):
    df = create_local_dataframe(spark, zip(texts), "text string")
    return dict(df.select("text", expr_fn(F.col("text"))).collect())


def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    before_dst = moment(datetime(2024, 3, 10, 1, 30))
    in_dst_gap = moment(datetime(2024, 3, 10, 2, 30, 0, 1))
    pre_epoch_micros = epoch_micros(moment(datetime(1969, 12, 31, 23, 59, 59, 999_999)))
    result_df = spark.range(1).select(
        micros_between(before_dst, in_dst_gap),
        pre_epoch_micros,
        time_bucket_index(pre_epoch_micros, timedelta(hours=1)),
    )
    assert result_df.first() == (3_600_000_001, -1, -1)
