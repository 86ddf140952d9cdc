"""Atomic publishing of multiple Parquet tables as numbered versions.

Parquet has no transactions, so each version is written to its own directory and is committed by
adding an entry to the ledger (the commit log)::

    <root>/v000007-1f0c2a9e/<table>/part-*.parquet
    <root>/ledger/000007.json

A job that fails partway through leaves no entry, so readers still see the previous version. Nothing
is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.session import read_folders, write_table
from rollcall.sources.storage import Folder


@dataclass
class Version:
    """A set of tables, plus any metadata (counts, offsets) that their job recorded in ``facts``."""

    spark: SparkSession
    number: int
    folder: str
    schemas: dict[str, dict] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    @property
    def root(self) -> str:
        return self.folder.rpartition("/")[0]

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def has(self, table: str) -> bool:
        """Return whether this version contains the table and its directory still exists."""
        return table in self.schemas and Folder(self.spark, self.folder).exists(table)

    def size_bytes(self, table: str) -> int:
        return Folder(self.spark, self.path(table)).size_bytes()

    def read(self, table: str) -> DataFrame:
        return read_folders(self.spark, self.schema(table), [self.path(table)])

    def write(
        self,
        table: str,
        df: DataFrame,
        options: dict[str, str] | None = None,
        folder_by: str | None = None,
    ) -> DataFrame:
        """Write a table to this draft version and return a DataFrame over the written data."""
        written_df = write_table(df, self.path(table), options, folder_by)
        self.schemas[table] = written_df.schema.jsonValue()
        return written_df

    def carry_over(self, previous: "Version") -> None:
        """Reuse the tables and metadata of ``previous`` in this draft version without copying any data."""
        self.folder, self.schemas, self.facts = (
            previous.folder,
            previous.schemas,
            dict(previous.facts),
        )


class Versions:
    """The versions stored under one root directory. Only one job may publish at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ledger = Folder(spark, f"{self.root}/ledger")

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        entries = [name for name in self._ledger.names() if name.endswith(".json")]
        return sorted(int(name.removesuffix(".json")) for name in entries)

    def get(self, number: int) -> Version:
        entry = json.loads(self._ledger.read_text(f"{number:06d}.json"))
        folder = f"{self.root}/{entry['folder']}"
        return Version(self.spark, number, folder, entry["schemas"], entry["facts"])

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def read_latest(self, table: str) -> DataFrame | None:
        """Read a snapshot table from the latest version, or return None if there are no versions."""
        latest = self.latest()
        return latest.read(table) if latest else None

    def read_all(
        self, table: str, numbers: Sequence[int] | None = None
    ) -> DataFrame | None:
        """Read an append-only table across all or the given versions in one scan, or return None if there are none."""
        versions = [
            self.get(number)
            for number in (self.numbers() if numbers is None else numbers)
        ]
        if not versions:
            return None
        return read_folders(
            self.spark,
            versions[-1].schema(table),
            dict.fromkeys(version.path(table) for version in versions),
        )

    def draft(self, number: int | None = None) -> Version:
        """Create a draft version, using the next number by default. It is invisible to readers until committed."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        return Version(
            self.spark, number, f"{self.root}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        )

    def record(self, draft: Version) -> None:
        entry = {"folder": draft.name, "facts": draft.facts, "schemas": draft.schemas}
        self._ledger.create_text(f"{draft.number:06d}.json", json.dumps(entry))

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a draft version and commit it if the block exits without an exception."""
        draft = self.draft(number)
        yield draft
        self.record(draft)


def publish_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Publish one table as the next version under ``root`` and return a DataFrame over the written data."""
    with Versions(df.sparkSession, root).publish() as draft:
        return draft.write(table, df)
