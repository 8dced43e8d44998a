"""Mutable tables with atomic commits, so an interrupted job never leaves a partial write visible.

Each write goes to a new numbered folder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so a job can read a table while writing its next
version. Each table supports one writer at a time. Use `publish` for output read by other tools.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from earnmark.operators.skew import lookup
from earnmark.runtime import empty_frame, new_scratch_folder
from earnmark.sources.files import literal_glob, glob_paths, write_parquet

# Compact a partition once it spans more than this many folders, to bound read amplification.
COMPACT_AFTER = 32
# Number of IDs per range partition. Range numbers wrap around to bound the partition count.
IDS_PER_RANGE = 2**22
NUM_RANGES = 4096

_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_COMPACT = "compact"


class ConcurrentWriteError(RuntimeError):
    """Raised when a table changed after it was opened, so writing could duplicate or lose rows."""


class NotRangePartitionedError(ValueError):
    """Raised when a table written without range partitioning is opened with ``range_by``."""


class Commit(NamedTuple):
    """A single write. Its label, such as a streaming batch ID, is used to detect replays."""

    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> Commit:
        number, kind, *label = path.rpartition("commit=")[2].split("/")[0].split(".", 2)
        return cls(int(number), kind, "".join(label))

    @property
    def folder(self) -> str:
        return f"commit={self.number:09d}.{self.kind}.{self.label}".rstrip(".")


# A commit and one range partition it wrote: the subfolder name, or "" if the table has no ranges.
CommitPart = tuple[Commit, str]


@dataclass
class StoredTable:
    """A table backed by a folder of commits. Writes with an already committed ``label`` are skipped.

    If ``range_by`` names an ID column, rows are range-partitioned on it, so a batch reads and
    compacts only the partitions it touches. For string IDs, ``range_number`` is the SQL expression
    that converts the ID to a number.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    range_by: str | None = None
    range_number: str | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        started_commits = self._list("commit=*")
        self._last_number = started_commits[-1].number if started_commits else 0
        self._commits = self._list("commit=*/_SUCCESS") if started_commits else []
        self._ranges: dict[Commit, set[str]] = defaultdict(set)
        if started_commits:
            self._note_ranges("commit=*")

    def exists(self) -> bool:
        return bool(self._commits)

    def version(self) -> int:
        """Return the number of the latest completed commit, or 0 if there is none."""
        return self._commits[-1].number if self._commits else 0

    def labels(self) -> list[str]:
        return [commit.label for commit in self._commits if commit.label]

    def holds(self, label: str) -> bool:
        return label in self.labels()

    def is_stale(self) -> bool:
        """Return whether another job has started a write since this table was opened."""
        return bool(self._list(Commit(self._last_number + 1, "*", "").folder))

    def current_folders(self) -> list[str]:
        """Return the folders of the current version. Data files elsewhere are historical."""
        return list(map(self._folder, self._current()))

    def replace(self, rows: DataFrame, label: str = "") -> StoredTable:
        """Replace the table's contents with ``rows``."""
        return self._write(rows, _REPLACE, label)

    def append(self, rows: DataFrame, label: str = "") -> StoredTable:
        """Append rows. In a keyed table, their keys must not already exist."""
        return self._write(rows, _APPEND, label)

    def upsert(
        self, rows: DataFrame, label: str = "", delete_if: str = "false"
    ) -> StoredTable:
        """Insert or update one row per key, or delete the key where ``delete_if`` is true."""
        if not self.exists():
            return self.append(rows.filter(f"({delete_if}) IS NOT TRUE"), label)
        change_expr = f"if({delete_if}, 'delete', 'update') AS change"
        return self.merge(rows.selectExpr("*", change_expr), label)

    def merge(self, changes: DataFrame, label: str = "") -> StoredTable:
        """Write one ``change`` per key: 'update', 'delete', or 'insert' if the key does not exist.

        Only the changes are written. They are merged on read, with no overhead for inserts.
        """
        return self._write(changes, _MERGE, label)

    def read(self, in_one_scan: bool = False) -> DataFrame:
        """Return the current rows.

        ``in_one_scan`` shuffles all rows by key instead of rescanning merge commits for updates.
        This is faster when reading the whole of a table that consists of merge commits.
        """
        commit_parts = self._current()
        return (
            self._merged_in_one_scan(commit_parts)
            if in_one_scan
            else self._merged(commit_parts)
        )

    def read_among(
        self, rows: DataFrame, ranges: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current rows whose ``range_by`` ID appears in ``rows``.

        If the result of `touched_ranges` is known, pass it as ``ranges`` to save a scan of ``rows``.
        """
        ids = rows.select(self.range_by).distinct()
        return self._merged_in_one_scan(self._touched_by(rows, ranges), ids)

    def touched_ranges(self) -> Column:
        """Return an aggregate expression that collects the range partitions of a group of rows."""
        return F.collect_set(self._range())

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the range partitions that ``rows`` touch, or the whole table if it has no ranges."""
        return self._merged(self._touched_by(rows))

    def written_as(self, label: str) -> DataFrame:
        """Return the rows written by the commit with the given label."""
        commits = [commit for commit in self._commits if commit.label == label]
        commit_parts = [
            (commit, partition)
            for commit in commits
            for partition in self._ranges[commit]
        ]
        return self._scan(commit_parts).drop("change", "commit")

    def written_after(self, version: int) -> DataFrame:
        """Return the rows written after the given version, each tagged with its ``version``."""
        commits = [
            c for c in self._commits if c.number > version and c.kind != _COMPACT
        ]
        rows = self._scan(
            [
                (commit, partition)
                for commit in commits
                for partition in self._ranges[commit]
            ]
        )
        return rows.withColumn("version", _commit_number()).drop("change", "commit")

    def _list(self, pattern: str) -> list[Commit]:
        return sorted(
            Commit.at(path) for path in glob_paths(self.spark, self.path, pattern)
        )

    def _note_ranges(self, commit_glob: str) -> None:
        for path in glob_paths(self.spark, self.path, f"{commit_glob}/[^_.]*"):
            name = path.rpartition("/")[2]
            self._ranges[Commit.at(path)].add(
                name if name.startswith("id_range=") else ""
            )
        if self.range_by and any(
            "" in partitions for partitions in self._ranges.values()
        ):
            raise NotRangePartitionedError(
                f"{self.path} was not stored by ranges of {self.range_by}"
            )

    def _range(self) -> Column:
        id_expr = self.range_number or self.range_by
        return F.expr(f"pmod(coalesce({id_expr}, 0) DIV {IDS_PER_RANGE}, {NUM_RANGES})")

    def _touched_by(
        self, rows: DataFrame, ranges: Sequence[int] | None = None
    ) -> list[CommitPart]:
        if not (self.range_by and self.exists()):
            return self._current()
        if ranges is None:
            ranges = [row[0] for row in rows.select(self._range()).distinct().collect()]
        return self._current(f"id_range={number}" for number in ranges)

    def _folder(self, commit_part: CommitPart) -> str:
        return f"{self.path}/{commit_part[0].folder}/{commit_part[1]}".rstrip("/")

    def _current(self, partitions: Iterable[str] | None = None) -> list[CommitPart]:
        active_parts: dict[str, list[CommitPart]] = defaultdict(list)
        for commit in self._commits:
            if commit.kind == _REPLACE:
                active_parts.clear()
            for partition in self._ranges[commit]:
                if commit.kind == _COMPACT:
                    active_parts[partition].clear()
                active_parts[partition].append((commit, partition))
        selected = list(active_parts if partitions is None else partitions)
        return sorted(
            part for partition in selected for part in active_parts[partition]
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> StoredTable:
        self.schema = self.schema or _to_ddl(rows)
        if label and self.holds(label):
            return self
        if self.is_stale():
            raise ConcurrentWriteError(
                f"another job has written to {self.path} meanwhile"
            )
        commit = Commit(self._last_number + 1, kind, label)
        self._last_number = commit.number
        range_cols = {"id_range": self._range()} if self.range_by else {}
        folder = f"{self.path}/{commit.folder}"
        partition_cols = [*range_cols, *self.partition_by]
        write_parquet(
            rows.withColumns(range_cols), folder, partition_cols, **self.write_options
        )
        self._commits.append(commit)
        self._note_ranges(literal_glob(commit.folder))
        folder_counts = Counter(
            partition for _, partition in self._current(self._ranges[commit])
        )
        to_compact = [
            partition
            for partition, count in folder_counts.items()
            if count > COMPACT_AFTER
        ]
        if to_compact and (self.key or self.range_by):
            self._write(self._merged(self._current(to_compact)), _COMPACT, "")
        return self

    def _merged(self, commit_parts: list[CommitPart]) -> DataFrame:
        rows = self._scan(commit_parts)
        if merge_parts := [part for part in commit_parts if part[0].kind == _MERGE]:
            revisions = self._scan(merge_parts).filter("change != 'insert'")
            rows = self._revised(
                rows.filter("change IS NULL OR change = 'insert'"), revisions
            )
        return rows.drop("change", "commit")

    def _revised(self, base_rows: DataFrame, revisions: DataFrame) -> DataFrame:
        newest_first = self._by_key().orderBy(F.desc("commit"))
        ranked = revisions.withColumn("age", F.row_number().over(newest_first))
        latest_updates = ranked.filter("age = 1 AND change = 'update'").drop("age")
        key_conditions = (f"original.`{name}` = revision.`{name}`" for name in self.key)
        is_superseded = F.expr(
            " AND ".join([*key_conditions, "original.commit < revision.commit"])
        )
        base_rows = base_rows.alias("original")
        revisions = revisions.alias("revision")
        return latest_updates.unionByName(
            base_rows.join(revisions, is_superseded, "left_anti")
        )

    def _merged_in_one_scan(
        self, commit_parts: list[CommitPart], ids: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(commit_parts).withColumn("commit", _commit_number())
        if ids is not None and commit_parts:
            rows = lookup(rows, ids, self.range_by, how="left_semi").select(
                rows.columns
            )
        if any(commit.kind == _MERGE for commit, _ in commit_parts):
            rows = self._in_force(rows)
        return rows.drop("change", "commit")

    def _in_force(self, rows: DataFrame) -> DataFrame:
        """Keep each key's latest revision unless it is a delete, plus rows with no later revision."""
        revision_commit = F.expr("if(change != 'insert', commit, NULL)")
        newest_first = self._by_key().orderBy(revision_commit.desc())
        running_window = newest_first.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = rows.withColumns(
            {
                "age": F.row_number().over(running_window),
                "last_revision": F.max(revision_commit).over(running_window),
            }
        )
        key_not_null = (f"`{name}` IS NOT NULL" for name in self.key)
        is_superseded = " AND ".join([*key_not_null, "commit < last_revision"])
        return ranked.filter(
            f"if(change != 'insert', age = 1 AND change = 'update', ({is_superseded}) IS NOT TRUE)"
        ).drop("age", "last_revision")

    def _by_key(self) -> WindowSpec:
        if not self.key:
            raise ValueError(
                f"{self.path} holds updates and can only be read with its key"
            )
        return Window.partitionBy(*self.key)

    def _scan(self, commit_parts: list[CommitPart]) -> DataFrame:
        self.schema = self.schema or self._stored_schema()
        empty_df = empty_frame(
            self.spark, f"{self.schema}, change string, commit string"
        )
        if not commit_parts:
            return empty_df
        folders = [literal_glob(self._folder(part)) for part in commit_parts]
        rows = self.spark.read.load(
            folders, "parquet", empty_df.schema, basePath=self.path
        )
        return rows.select(empty_df.columns)

    def _stored_schema(self) -> str:
        if not (folders := self.current_folders()):
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return _to_ddl(self.spark.read.parquet(literal_glob(folders[-1])))


def _commit_number() -> Column:
    return F.substring_index("commit", ".", 1).cast("int")


def _to_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in rows.dtypes if name != "change"
    )


class Store:
    """The root output folder of a deployment. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_folder(spark)

    def path(self, *names: object) -> str:
        return "/".join([self.root, *map(str, names)])

    def table(self, *names: object, **table_options) -> StoredTable:
        """Open the table in a subfolder, forwarding ``table_options`` to `StoredTable`."""
        return StoredTable(self.spark, self.path(*names), **table_options)
