"""Parquet tables with atomic commits.

A Spark write is not atomic, and overwriting a folder deletes it before the new rows exist. Each
write therefore goes to a new folder under ``data/`` and is then committed by a small manifest under
``versions/`` that lists the table's folders. A failed or interrupted write is never listed, so it
is never visible to readers.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cached_property, partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.times import time_literal
from tallygate.schemas import TEXT, TIME
from tallygate.sources.files import Location
from tallygate.sources.key_buckets import bucketed_keys
from tallygate.sources.workspace import write_with_metrics

# The partition folder that Spark uses for rows with a null month.
_NULL_MONTH_PARTITION = "month=__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """The commit was rejected because another writer changed the table after it was opened."""


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table.

    ``tag`` identifies the run or batch that wrote it, and ``highest`` is the maximum of the table's
    tracked column in that write, as a string. A part without a ``month`` may contain any month.
    """

    path: str
    tag: str | None = None
    month: str | None = None
    adopted: bool = False
    highest: str | None = None


@dataclass(frozen=True)
class WriteResult:
    """The parts created by one write, and their total row count."""

    parts: list[TablePart]
    row_count: int


def part_path_column() -> Column:
    """Return the path of each row's part. Only valid for rows read directly from a table."""
    return F.regexp_extract(
        "_metadata.file_path", "(data/[0-9a-f]{32}(/month=[^/]+)?)/[^/]+$", 1
    )


class Table:
    """A table snapshot taken on first use, plus the changes committed through this object.

    ``tracked`` optionally names a timestamp or integer column whose maximum each write records.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        tracked: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        self.schema = schema
        self.tracked = tracked
        # Concurrent branches of a run may share this object.
        self._lock = Lock()

    @cached_property
    def _state(self) -> tuple[int, list[TablePart]]:
        versions = self.location / "versions"
        names = versions.names()
        if not names:
            return 0, []
        manifest = json.loads((versions / names[-1]).read_text())
        return int(names[-1].removesuffix(".json")), [
            TablePart(**part) for part in manifest
        ]

    @property
    def parts(self) -> list[TablePart]:
        with self._lock:
            return list(self._state[1])

    def highest(self) -> datetime | int | None:
        """Return the maximum of the tracked column from metadata, without scanning any data."""
        parse = (
            datetime.fromisoformat
            if self.schema[self.tracked].dataType == TIME
            else int
        )
        return max(
            (parse(part.highest) for part in self.parts if part.highest), default=None
        )

    def tagged(self, tag: str | None) -> list[TablePart]:
        """Return the parts written with ``tag``, or the untagged parts if it is ``None``."""
        return [part for part in self.parts if part.tag == tag]

    def in_months(self, months: Iterable[str]) -> list[TablePart]:
        """Return the parts that may contain rows for these months, each given as its first day."""
        target_months = {None, *months}
        return [part for part in self.parts if part.month in target_months]

    def read(self, parts: Iterable[TablePart] | None = None) -> DataFrame:
        """Read the table, or only the given parts. A table that was never written is empty."""
        paths = [
            part.path if part.adopted else (self.location / part.path).path
            for part in (self.parts if parts is None else parts)
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows whose tracked time is in ``[start, end]``, pruning other month partitions."""
        first = start.date().replace(day=1).isoformat()
        last = end.date().isoformat()
        rows = self.read(
            part for part in self.parts if first <= (part.month or first) <= last
        )
        return rows.filter(
            F.col(self.tracked).between(time_literal(start), time_literal(end))
        )

    def keys(self, key: str, parts: Iterable[TablePart] | None = None) -> DataFrame:
        """Read a string column of the table or the given parts, bucketed to avoid join shuffles."""
        by_write = defaultdict(list)
        for part in self.parts if parts is None else parts:
            by_write[part.path.partition("/month=")[0]].append(part)
        if not by_write:
            return self.read([]).select(key).limit(0)
        writes = {
            _hash_part_paths(group): partial(self.read, group)
            for group in by_write.values()
        }
        return bucketed_keys(self.location / "keys" / key, key, writes)

    def written(self) -> DataFrame:
        """Read the rows written to the table, excluding adopted (external) parts."""
        return self.read(part for part in self.parts if not part.adopted)

    def parts_holding(self, part_paths: Iterable[str]) -> list[TablePart]:
        """Map ``part_path_column`` values to parts. An unmatched one selects all adopted parts."""
        paths = set(part_paths)
        matched = [part for part in self.parts if part.path in paths]
        return matched + [
            part for part in self.parts if part.adopted and len(matched) < len(paths)
        ]

    def stage(
        self, rows: DataFrame, tag: str | None = None, by_month: bool = False
    ) -> WriteResult:
        """Write rows to a new data folder without committing them.

        ``by_month`` partitions on the rows' extra ``month`` column, creating one part per value.
        """
        folder = _new_part_path()
        target = self.location / folder
        partition_by = ["month"] if by_month else []
        columns = [
            f"CAST({c.name} AS {c.dataType.simpleString()}) {c.name}"
            for c in self.schema
        ]
        aggregates = {"rows": F.count("*"), "highest": self._highest()}
        metrics = write_with_metrics(
            rows.selectExpr(*columns, *partition_by),
            target.path,
            *partition_by,
            **aggregates,
        )
        root_part = TablePart(folder, tag, highest=metrics["highest"])
        return WriteResult(
            self._months_of(root_part) if by_month else [root_part], metrics["rows"]
        )

    def commit(self, add: Iterable[TablePart], drop: Iterable[TablePart] = ()) -> None:
        """Add and drop parts atomically. Dropped parts stay on disk for active readers."""
        added, dropped = list(add), set(drop)
        with self._lock:
            version, current = self._state
            parts = [*(part for part in current if part not in dropped), *added]
            if parts == current:
                return
            manifest_file = self.location / "versions" / f"{version + 1:010d}.json"
            try:
                manifest_file.create_text(json.dumps([asdict(part) for part in parts]))
            except FileExistsError as error:
                raise ConcurrentWriteError(self.location.path) from error
            self._state = version + 1, parts

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as a read-only external part, without copying it."""
        source = Location(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(path)
        self.commit(self.measured([TablePart(source.full_path(), adopted=True)]))

    def measured(self, parts: list[TablePart]) -> list[TablePart]:
        """Scan the parts and return them with ``highest`` set to their overall tracked maximum."""
        if not (self.tracked and parts):
            return parts
        (max_value,) = self.read(parts).agg(self._highest()).first()
        return [replace(part, highest=max_value) for part in parts]

    def move_in(self, folder: Location, tag: str | None, max_value: str | None) -> None:
        """Add a finished, month-partitioned folder on the table's file system by renaming it."""
        root_part = TablePart(_new_part_path(), tag, highest=max_value)
        folder.publish_as(self.location / root_part.path)
        self.commit(self._months_of(root_part))

    def append(
        self, rows: DataFrame, tag: str | None = None, by_month: bool = False
    ) -> WriteResult:
        """Append rows to the table."""
        return self.swap([], rows, tag, by_month)

    def put(self, rows: DataFrame, tag: str) -> WriteResult:
        """Overwrite the rows written with the same tag, so that retries are idempotent."""
        return self.swap(self.tagged(tag), rows, tag)

    def replace(
        self, rows: DataFrame, tag: str | None = None, by_month: bool = False
    ) -> WriteResult:
        """Overwrite the whole table. The new rows may be derived from the table itself."""
        return self.swap(self.parts, rows, tag, by_month)

    def swap(
        self,
        old_parts: list[TablePart],
        rows: DataFrame,
        tag: str | None = None,
        by_month: bool = False,
    ) -> WriteResult:
        """Atomically replace the given parts with new rows."""
        staged = self.stage(rows, tag, by_month)
        self.commit(staged.parts, old_parts)
        return staged

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or incomplete writes, for a retention policy to delete."""
        referenced = {
            part.path.split("/")[1] for part in self.parts if not part.adopted
        }
        data = self.location / "data"
        return [(data / name).path for name in data.names() if name not in referenced]

    def _months_of(self, root_part: TablePart) -> list[TablePart]:
        return [
            replace(
                root_part,
                path=f"{root_part.path}/{name}",
                month=(
                    None
                    if name == _NULL_MONTH_PARTITION
                    else name.removeprefix("month=")
                ),
            )
            for name in (self.location / root_part.path).names()
        ]

    def _highest(self) -> Column:
        return F.max(self.tracked or F.lit(None)).cast(TEXT)


def _new_part_path() -> str:
    return f"data/{uuid4().hex}"


def _hash_part_paths(parts: list[TablePart]) -> str:
    paths = json.dumps(sorted(part.path for part in parts))
    return hashlib.sha256(paths.encode()).hexdigest()[:32]
