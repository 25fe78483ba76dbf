"""Output tables with atomic commits, so a failed job never exposes a partial write.

Overwriting a directory deletes it first, so a failure mid-write loses the table. Instead, each
commit goes to a new numbered subdirectory and becomes visible only once Spark marks it complete::

    decisions/00000001-full-<label>/     superseded
    decisions/00000002-full-<label>/     base commit of the current table
    decisions/00000003-added-<label>/    delta appended to the base

Nothing is ever deleted; ``superseded`` lists the directories that a retention policy can remove.
Concurrent writers are not supported.
"""

import logging
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwheel.relational.rows import create_literal_df
from lendwheel.storage.files import COMPLETION_MARKER, read_files, write_files
from lendwheel.storage.filesystem import Location, join_path, escape_glob

_log = logging.getLogger(__name__)

# A commit is a full snapshot, an appended delta, or a compaction of all deltas since the snapshot.
_FULL, _ADDED, _FOLDED = "full", "added", "folded"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_ADDED}|{_FOLDED})-([\w-]+)")


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"


class TableLayers(NamedTuple):
    """A table's base rows, the rows appended since (if any), and the number of delta commits."""

    base: DataFrame
    added: DataFrame | None
    appends: int


class StoredTable:
    """The table ``name`` in an output directory. If given, ``schema`` is enforced on write.

    A write can have a label, such as a micro-batch ID. The write is skipped if the table already
    has a commit with that label, which makes retries after a restart idempotent.

    With ``sole_writer``, the table directory is listed once and later commits are tracked in
    memory, so file system calls per batch do not grow over the lifetime of a stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        *,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.location = join_path(output_dir, name)
        self._declared_schema = self._schema = schema
        self._file_format = file_format
        self._folder = Location(spark, self.location)
        self._known_attempts = self._list_attempts() if sole_writer else None
        self._known_complete: set[_Commit] = set()

    def exists(self) -> bool:
        return any(map(self._is_complete, reversed(self._attempts())))

    def labels(self) -> list[str]:
        """Return the labels of the active commits, oldest first."""
        return [commit.label for commit in self._current()]

    def next_number(self) -> int:
        """Return the next commit number, which is greater than all previous ones."""
        return max((commit.number for commit in self._attempts()), default=0) + 1

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read(self._current())

    def read_layers(self) -> TableLayers:
        """Return a snapshot of the table, split into base rows and appended deltas."""
        commits = self._current()
        base, deltas = commits[:1], commits[1:]
        return TableLayers(
            self._read(base), self._read(deltas) if deltas else None, len(deltas)
        )

    def create_unless_exists(self) -> None:
        """Create an empty table with its schema if missing, so it is readable before data arrives."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with the rows and return its stored contents."""
        if label not in self.labels():
            self._write(rows, _FULL, label)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        if not any(
            commit.label == label and self._is_complete(commit)
            for commit in self._attempts()
        ):
            self._write(rows, _ADDED if self.exists() else _FULL, label)

    def replace_appended(self, rows: DataFrame) -> None:
        """Replace all appended deltas with these rows, leaving the base commit unchanged."""
        self._write(rows, _FOLDED, None)

    def appended_share(self) -> float:
        """Return the fraction of the table's bytes stored in appended deltas."""
        commit_dirs = (
            join_path(self.location, commit.folder) for commit in self._current()
        )
        sizes = [Location(self.spark, commit_dir).size() for commit_dir in commit_dirs]
        return sum(sizes[1:]) / max(sum(sizes), 1)

    def insert_new(self, rows: DataFrame, key: str) -> None:
        """Insert the rows whose ``key`` is not already in the table, creating it if needed."""
        if self.exists():
            rows = rows.join(self.read(), key, "left_anti").selectExpr(*rows.columns)
        self.append(rows)

    def superseded(self) -> list[str]:
        """List the directories of superseded or aborted commits, which are no longer needed."""
        active_commits = self._current()
        return [
            join_path(self.location, commit.folder)
            for commit in self._attempts()
            if active_commits
            and commit < active_commits[-1]
            and commit not in active_commits
        ]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if paths := [
            escape_glob(join_path(self.location, commit.folder)) for commit in commits
        ]:
            return read_files(self.spark, self._schema, paths, self._file_format)
        if self._schema is None:
            raise FileNotFoundError(f"no complete table at {self.location}")
        return create_literal_df(self.spark, [], self._schema)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if self._declared_schema:
            rows = rows.selectExpr(*self._declared_schema.names).to(
                self._declared_schema
            )
        self._schema = rows.schema
        commit = _Commit(self.next_number(), kind, label or uuid.uuid4().hex[:12])
        dir_name = commit.folder
        if not _FOLDER_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_' and '-'"
            )
        if self._known_attempts is not None:
            self._known_attempts.append(commit)
        write_files(rows, join_path(self.location, dir_name), self._file_format)
        _log.info("stored %s in %s", dir_name, self.location)

    def _attempts(self) -> list[_Commit]:
        return (
            self._list_attempts()
            if self._known_attempts is None
            else self._known_attempts
        )

    def _list_attempts(self) -> list[_Commit]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, self._folder.entries())
        )
        return sorted(_Commit(int(match[1]), match[2], match[3]) for match in matches)

    def _is_complete(self, commit: _Commit) -> bool:
        marker_path = join_path(commit.folder, COMPLETION_MARKER)
        if commit not in self._known_complete and self._folder.holds(marker_path):
            self._known_complete.add(commit)
        return commit in self._known_complete

    def _current(self) -> list[_Commit]:
        active_commits, seen_compaction = [], False
        for commit in reversed(self._attempts()):
            if (commit.kind == _FULL or not seen_compaction) and self._is_complete(
                commit
            ):
                active_commits.append(commit)
                if commit.kind == _FULL:
                    break
                seen_compaction = commit.kind == _FOLDED
        return active_commits[::-1]
