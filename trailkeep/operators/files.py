"""File pruning for incremental runs, to skip files that contain no new rows.

Spark's Parquet reader cannot use the statistics of a `timestamp_ntz` or INT96 column for data
skipping, even though the plan shows the filter as pushed down. Without pruning, every run would
decode the whole source.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Files are grouped by a hash of their path, so the filter stays small for a source of any size.
_FILE_GROUPS = 16_384


def skip_older_files(df: DataFrame) -> DataFrame:
    """Return the same filtered rows, skipping files older than the oldest file with a matching row.

    Modification time is a weak signal for copied or rewritten files. So if the scan is repeatable,
    newer files with no matching row are skipped too, unless they share a group with a matching file.

    This requires a preliminary scan of only the filter columns. A DataFrame not read directly from
    Parquet, the only format whose metadata has a row index, is returned unchanged.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return df
    modified_at = F.unix_micros(metadata["file_modification_time"])
    group = F.pmod(F.hash(metadata["file_path"]), F.lit(_FILE_GROUPS))
    file_info = df.select(modified_at.alias("written"), group.alias("group"))
    observation = Observation()
    metrics = F.min("written").alias("oldest"), F.collect_set("group").alias("groups")
    file_info.observe(observation, *metrics).write.format("noop").mode("append").save()
    recent = df.filter(modified_at >= F.lit(observation.get["oldest"]))
    return (
        recent.filter(group.isin(observation.get["groups"]))
        if _is_scan_repeatable(df)
        else recent
    )


def _is_scan_repeatable(df: DataFrame) -> bool:
    """Return whether a second scan would find the same rows in the same files.

    If not, the watermark could advance past skipped rows. This rules out filters that depend on the
    current time or on other tables, and sources whose files are listed again for each scan, such as
    partitioned catalog tables.
    """
    plan = df._jdf.queryExecution().analyzed()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    leaves = plan.collectLeaves()
    return (
        plan.deterministic()
        and not plan.containsPattern(patterns.CURRENT_LIKE())
        and not plan.containsPattern(patterns.PLAN_EXPRESSION())
        and leaves.size() == 1
        and leaves.head().nodeName() == "LogicalRelation"
        and leaves.head().relation().location().getClass().getSimpleName()
        == "InMemoryFileIndex"
    )
