"""Versioned storage for job outputs: ``<root>/<layer>/<name>/<commit>/*.parquet``.

Every write goes to a new directory and becomes visible only once its commit marker exists. Readers never see a
partial write, an interrupted job corrupts nothing, and nothing is overwritten or deleted. A write may have a
label, such as a run or batch ID. Labelled writes are idempotent, which makes every job restartable.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealscope.functions.sql import quoted
from dealscope.operators.frames import union_by_name
from dealscope.sources import scratch
from dealscope.sources.files import Location

COMMIT_MARKER = "_committed.json"
LOG_PARTITION_COLUMN = "prediction_date"


class NotPublished(LookupError):
    """Raised when a job needs a dataset that no upstream job has published."""


@dataclass(frozen=True)
class Commit:
    """A completed write, stored in a directory named ``<sequence>.<label>.<attempt>``."""

    folder: Location

    @property
    def sequence(self) -> int:
        return int(self.folder.name.split(".")[0])

    @property
    def label(self) -> str:
        return self.folder.name.split(".")[1]

    def content(self) -> dict:
        """Read the commit marker, which holds either the data's schema or the document itself."""
        return (self.folder / COMMIT_MARKER).read_json()


def read_commits(commits: Sequence[Commit]) -> DataFrame:
    """Read the given commits of one dataset, using the schema of the first."""
    schema = StructType.fromJson(commits[0].content())
    # Without this option, partition discovery rejects partitions under multiple base directories.
    reader = (
        commits[0]
        .folder.spark.read.schema(schema)
        .option("ignoreInvalidPartitionPaths", True)
    )
    df = reader.parquet(*(commit.folder.uri for commit in commits))
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


class CommitHistory:
    """The commit history of a dataset. Assumes a single writer at a time."""

    def __init__(self, folder: Location):
        self.folder = folder

    def commits(self) -> Iterator[Commit]:
        """Iterate over commits, newest first. Markers are checked lazily, so a long history stays cheap."""
        return self._finished("*")

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with ``label``, if any."""
        if label and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        return next(self._finished(label), None) if label else None

    def exists(self) -> bool:
        return any(self.commits())

    def newest(self) -> Commit:
        commit = next(self.commits(), None)
        if commit is None:
            raise NotPublished(f"nothing has been written to {self.folder.uri}")
        return commit

    def commit(
        self,
        write_fn: Callable[[Location], None],
        content: dict,
        label: str | None = None,
    ) -> Commit:
        """Call ``write_fn`` on a new directory, then write ``content`` to its commit marker.

        If ``label`` is already committed, return that commit without writing.
        """
        if existing_commit := self.find(label):
            return existing_commit
        sequence = next((commit.sequence for commit in self.commits()), 0) + 1
        commit_dir = (
            self.folder / f"{sequence:09d}.{label or ''}.{uuid.uuid4().hex[:8]}"
        )
        write_fn(commit_dir)
        (commit_dir / COMMIT_MARKER).create_json(content)
        return Commit(commit_dir)

    def _finished(self, label_pattern: str) -> Iterator[Commit]:
        attempt_dirs = self.folder.glob(f"[0-9]*.{label_pattern}.*", descending=True)
        return (
            Commit(attempt_dir)
            for attempt_dir in attempt_dirs
            if (attempt_dir / COMMIT_MARKER).exists()
        )

    def _write(
        self, df: DataFrame, label: str | None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        def write_parquet(commit_dir: Location) -> None:
            df.write.parquet(
                commit_dir.uri,
                partitionBy=list(partition_by) or None,
                compression=scratch.COMPRESSION,
            )

        return read_commits([self.commit(write_parquet, df.schema.jsonValue(), label)])


class Table(CommitHistory):
    """A dataset in which each write is a full snapshot that replaces the previous one."""

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` and return the stored rows."""
        return self._write(df, label, partition_by)

    def read(self) -> DataFrame:
        return read_commits([self.newest()])

    def superseded(self, num_to_keep: int) -> list[Location]:
        """List the directories of all but the latest ``num_to_keep`` versions, for a retention policy to expire."""
        if num_to_keep < 1:
            raise ValueError("the current version of a table must be kept")
        return [commit.folder for commit in islice(self.commits(), num_to_keep, None)]


class Log(CommitHistory):
    """An append-only dataset, partitioned by default on ``prediction_date`` (if present) to allow partition pruning."""

    def append(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` as one batch and return the stored batch."""
        return self._write(
            df,
            label,
            partition_by
            or [name for name in df.columns if name == LOG_PARTITION_COLUMN],
        )

    def read(self) -> DataFrame:
        """Read all committed batches, globbing for their markers rather than checking each one individually."""
        commits = [
            Commit(marker.parent)
            for marker in self.folder.glob(f"[0-9]*/{COMMIT_MARKER}", descending=True)
        ]
        if not commits:
            raise NotPublished(f"nothing has been appended to {self.folder.uri}")
        unpartitioned_dirs = {
            file.parent for file in self.folder.glob("[0-9]*/*.parquet")
        }
        commits_by_layout = (
            [
                commit
                for commit in commits
                if (commit.folder in unpartitioned_dirs) == is_flat
            ]
            for is_flat in (False, True)
        )
        return union_by_name(map(read_commits, filter(None, commits_by_layout)))


class Document(CommitHistory):
    """A small JSON object that each write replaces."""

    def replace(self, content: dict, label: str | None = None) -> Commit:
        return self.commit(lambda commit_dir: None, content, label)

    def read(self) -> dict:
        return self.newest().content()


class Store:
    """A catalog of one deployment's datasets, addressed by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch storage. It does not outlive the application."""
        return cls(spark, scratch.new_folder(spark, "store").uri)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.root / layer / name)

    def log(self, layer: str, name: str) -> Log:
        return Log(self.root / layer / name)

    def document(self, layer: str, name: str) -> Document:
        return Document(self.root / layer / name)
