"""Helpers for joining results computed on a narrow projection back to the full documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def identity(*extra_columns: str) -> Column:
    """Build a compact join key that distinguishes documents with a null or duplicate `doc_id`."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct("doc_id", text_hash, *extra_columns).alias("identity")


def join_documents(results: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join `results` to `docs` on `identity` = `key`, adding each document as the struct `row`.

    Documents are deduplicated deterministically by key. Each task drops its local duplicates
    before the shuffle, and the text is shuffled only once.
    """
    # Cast up front, since an implicit cast in the join would trigger a second shuffle.
    join_key = key.cast(results.schema["identity"].dataType).alias("identity")
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    window = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed_docs.withColumn("repeat", F.row_number().over(window)).filter(
        "repeat = 1"
    )
    return deduplicated.drop("repeat").join(results, "identity")
