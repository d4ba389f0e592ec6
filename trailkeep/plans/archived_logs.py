"""Adapter that exposes a stored archive's marts through the log interface used by report jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.times import moment, to_utc_ntz
from trailkeep.operators.increments import ARCHIVED_AT, DEFAULT_WATERMARK
from trailkeep.operators.versions import with_adjacent_versions
from trailkeep.plans.archive import MART, Archive
from trailkeep.sources.capture import VISIBLE_FROM, VISIBLE_TO
from trailkeep.sources.logs import ACTIVITY_LOGS, LOGS, TAG_ASSIGNMENT_KEY

# Key columns of each log in which later rows supersede earlier ones.
_VERSIONED_LOG_KEYS = {name: log.key for name, log in LOGS.items() if not log.immutable}
_VERSIONED_LOG_KEYS["tag_references"] = TAG_ASSIGNMENT_KEY


@dataclass(frozen=True)
class ArchivedLogs:
    """Reads archived activity in [`since`, `until`), plus all grants, tags and dependencies.

    A row is visible from the run that archived it until the run that archived its next version. A
    tag's first version is visible from the beginning, because its assignment time is unknown.
    """

    archive: Archive
    since: datetime | None = None
    until: datetime | None = None

    def rows(self, log: str) -> DataFrame:
        """Return the archived rows as stored."""
        time_range = (self.since, self.until) if log in ACTIVITY_LOGS else ()
        return self.archive.read(log, MART, *time_range)

    def history(self, log: str) -> DataFrame:
        """Return the archived rows with `visible_from`, plus `visible_to` for tags."""
        df = self._stamped(log)
        if log != "tag_references":
            return df
        tags_df = with_adjacent_versions(df, TAG_ASSIGNMENT_KEY, VISIBLE_FROM)
        first_version_start = F.when(
            F.col("previous_version").isNull(), moment(DEFAULT_WATERMARK)
        )
        tags_df = tags_df.withColumn(
            VISIBLE_FROM, F.coalesce(first_version_start, VISIBLE_FROM)
        )
        return tags_df.withColumnRenamed("next_version", VISIBLE_TO).drop(
            "previous_version"
        )

    def current(self, log: str) -> DataFrame:
        """Return the rows that have not been superseded by a later run."""
        if log not in _VERSIONED_LOG_KEYS:
            return self.rows(log).drop(ARCHIVED_AT)
        versions_df = with_adjacent_versions(
            self.rows(log), _VERSIONED_LOG_KEYS[log], ARCHIVED_AT
        )
        latest_df = versions_df.filter(F.col("next_version").isNull())
        return latest_df.drop(ARCHIVED_AT, "previous_version", "next_version")

    def _stamped(self, log: str) -> DataFrame:
        df = self.rows(log)
        return df.withColumn(VISIBLE_FROM, to_utc_ntz(df.schema[ARCHIVED_AT])).drop(
            ARCHIVED_AT
        )
