"""A table's ledger: the transaction log that separates committed batches from partial writes.

A partially written batch would advance the high-water mark past rows that were never stored. To
prevent this, each batch is written to a new folder and is committed only once a ledger entry
references it:

    <table>/data/archive_part=<id>/archived_at=<time>/event_date=<day>/part-*.parquet
    <table>/ledger/0000000007.json
"""

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trailkeep.tables.partitioning import Partitioning

_TIMESTAMP_FIELDS = ("run_at", "refreshed_at")


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files: one `period` of a keyed table, or a batch with row count `rows`.

    `ranges` holds min/max statistics for some of a batch's columns.
    """

    folder: str
    rows: int | None = None
    ranges: dict[str, list] = field(default_factory=dict)
    period: str | None = None


@dataclass(frozen=True)
class Entry:
    """A table snapshot after a commit, including its latest run, full refresh and micro-batch."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partitioning: Partitioning = field(default_factory=Partitioning)
    parts: tuple[Part, ...] = ()
    rows: int = 0
    run_at: datetime | None = None
    refreshed_at: datetime | None = None
    stream_batch: str | None = None

    def to_json(self) -> str:
        serialized = {
            "schema": self.schema.jsonValue(),
            "partitioning": asdict(self.partitioning),
            "parts": [asdict(part) for part in self.parts],
        }
        return json.dumps(vars(self) | serialized, default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "Entry":
        raw = json.loads(text)
        if "partitioning" not in raw:
            raise ValueError(
                "this table was written by trailkeep 0.1, without partition columns"
            )
        parsed = {
            "schema": StructType.fromJson(raw["schema"]),
            "partitioning": Partitioning(**raw["partitioning"]),
            "parts": tuple(Part(**part) for part in raw["parts"]),
            **{
                name: raw[name] and datetime.fromisoformat(raw[name])
                for name in _TIMESTAMP_FIELDS
            },
        }
        return cls(**raw | parsed)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Ledger:
    """A log of consecutively numbered entries in `folder`, on any file system Spark can write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files, self._root = resolve_hadoop_path(spark, folder)

    def latest(self) -> Entry:
        """Return the latest entry, or an empty entry numbered 0 if there is none.

        Uses binary search instead of a directory listing.
        """
        upper = 1
        while not self._lacks(upper):
            upper *= 2
        number = bisect_left(range(upper), True, upper // 2 + 1, key=self._lacks) - 1
        if not number:
            return Entry()
        with closing(self._files.open(self._path(number))) as stream:
            return Entry.from_json(stream.readAllBytes().decode())

    def add(self, entry: Entry) -> None:
        """Commit the entry atomically. Fails if another job has committed the same entry number."""
        tmp = self._root.suffix(f"/{uuid.uuid4().hex}.draft")
        with closing(self._files.create(tmp, False)) as stream:
            stream.write(entry.to_json().encode())
        if not (
            self._lacks(entry.number)
            and self._files.rename(tmp, self._path(entry.number))
        ):
            raise FileExistsError(
                f"another job has added entry {entry.number} to {self.folder}"
            )

    def _lacks(self, number: int) -> bool:
        return not self._files.exists(self._path(number))

    def _path(self, number: int):
        return self._root.suffix(f"/{number:010d}.json")
