"""Operators for row deduplication, versioning and replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_by_key
from trailkeep.session import get_shuffle_partitions


def deduplicate_by_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Return one row per id with the given columns. Rows sharing an id must be exact duplicates.

    A distinct over the few required columns is a hash aggregate that removes duplicates before the
    shuffle. `dropDuplicates` on the id alone would sort whenever a string column is included.
    """
    return df.select(id_column, *columns).distinct()


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_columns` of each key's maximum row, plus any additional `aggregates`.

    Rows are compared column by column: nulls lowest, false below true, strings by code point. Each
    task shuffles only one candidate per key, regardless of how many versions it reads.
    """
    max_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_columns)).alias("_greatest"), *aggregates
    )
    return max_df.select("*", "_greatest.*").drop("_greatest")


def with_adjacent_versions(
    df: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Add the `previous_version` and `next_version` of each row's key, null where there is none.

    The window processes one row per key and version, regardless of how many rows share them.
    """
    version_window = Window.partitionBy(*key).orderBy(version_column)
    adjacent_versions = {
        "previous_version": F.lag(version_column).over(version_window),
        "next_version": F.lead(version_column).over(version_window),
    }
    versions_df = (
        df.select(*key, version_column).distinct().withColumns(adjacent_versions)
    )
    return join_by_key(df, versions_df, [*key, version_column], nulls_match=True)


def repeat(df: DataFrame, count_column: str, rows_per_piece: int = 10_000) -> DataFrame:
    """Repeat each row `count_column` times and drop that column."""
    return explode_by_count(df, count_column, rows_per_piece).drop(count_column)


def explode_by_count(
    df: DataFrame, count_column: str, rows_per_piece: int = 10_000
) -> DataFrame:
    """Repeat each row `count_column` times, replacing the count with a 1-based copy index.

    Rows with very large counts are first split into chunks and repartitioned across all tasks.
    """
    count = F.col(count_column)
    chunk_size = F.lit(rows_per_piece)
    chunks_df = (
        df.filter(count > chunk_size)
        .withColumn(count_column, F.explode(F.sequence(count, F.lit(1), -chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    copy_indices = F.sequence(F.greatest(count - chunk_size + 1, F.lit(1)), count)
    bounded_df = df.filter(count.between(1, chunk_size)).union(chunks_df)
    return bounded_df.withColumn(count_column, F.explode(copy_indices))
