"""Incremental tables that append one part per version and are compacted to limit read amplification."""

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollcall.operators.broadcasts import never_broadcast
from rollcall.session import read_folders
from rollcall.sources.buckets import (
    bucket_count,
    get_bucket_paths,
    get_bucket_ids,
    write_buckets,
)
from rollcall.sources.versions import Version

MAX_PARTS = 8
# Key sets up to this size may be broadcast, which avoids shuffling the parts during a lookup.
SMALL_KEY_SET_LIMIT = 10_000

_MERGED_SUFFIX = "_merged"


class Part(NamedTuple):
    """Part metadata as recorded in the ledger. ``folder`` is relative to the version store's root."""

    folder: str
    size_bytes: int
    buckets: int = 1


def _write_default(draft: Version, rows: DataFrame, name: str) -> DataFrame:
    return draft.write(name, rows)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. A key has at most one row per part, so windows stay small."""
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(f'{column} DESC' for column in order_by)}"
    return (
        rows.selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


@dataclass(frozen=True)
class MultipartTable:
    """A table where each version writes only its new rows and records the parts that make up the full table.

    Above ``MAX_PARTS``, the newest parts are compacted together with any older parts of similar size, so each
    row is rewritten only a few times. ``reduce`` drops superseded rows. If ``key`` is set, large parts are
    bucketed by it, so a lookup of a few keys reads only the matching buckets.
    """

    name: str
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows
    write: Callable[[Version, DataFrame, str], DataFrame] = _write_default
    key: Sequence[str] = ()

    def paths(self, version: Version) -> list[str]:
        """Return the directories the table references as of ``version``. Its other directories can be expired."""
        return _get_part_paths(version, self._parts(version))

    def read(self, version: Version | None) -> DataFrame | None:
        """Read the table as of ``version``, or return None if ``version`` is None."""
        return (
            None
            if version is None
            else self._reduced(version, self._scan(version, self.paths(version)))
        )

    def lookup(
        self, version: Version, keys_df: DataFrame, many: bool = False
    ) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, as of ``version``.

        ``keys_df`` is evaluated more than once, so materialize it first. Key sets larger than
        ``SMALL_KEY_SET_LIMIT`` are never broadcast, regardless of their size on disk. Pass ``many=True``
        to disable the broadcast without counting the keys.
        """
        parts = self._parts(version)
        keys_df = keys_df.select(*self.key)
        max_buckets = max(part.buckets for part in parts)
        bucket_ids = (
            get_bucket_ids(keys_df, self.key, max_buckets) if max_buckets > 1 else ()
        )
        rows = self._scan(
            version,
            [
                bucket_path
                for part, path in zip(parts, _get_part_paths(version, parts))
                for bucket_path in get_bucket_paths(
                    version.spark, path, part.buckets, bucket_ids
                )
            ],
        )
        many = many or keys_df.count() > SMALL_KEY_SET_LIMIT
        matched_df = rows.join(
            never_broadcast(keys_df) if many else keys_df, keys_df.columns, "left_semi"
        )
        return self._reduced(version, matched_df.select(rows.columns))

    def append(
        self,
        draft: Version,
        previous: Version | None,
        rows: DataFrame,
        at_most: int | None = None,
    ) -> DataFrame:
        """Append already reduced rows as a new part on top of ``previous`` and return a DataFrame over that part.

        A keyed table counts the rows first, unless ``at_most`` gives an upper bound on the row count.
        """
        parts = [
            *(self._parts(previous) if previous else []),
            self._write_part(draft, self.name, rows, at_most),
        ]
        if len(parts) > MAX_PARTS:
            merge_count = _count_parts_to_merge([part.size_bytes for part in parts])
            parts[-merge_count:] = [
                self._write_merged(
                    draft,
                    self._scan(draft, _get_part_paths(draft, parts[-merge_count:])),
                )
            ]
        draft.facts.setdefault("parts", {})[self.name] = parts
        return draft.read(self.name)

    def remove(
        self, draft: Version, condition: str, instead: DataFrame | None = None
    ) -> None:
        """Delete the rows matching ``condition`` from a draft initialized with ``inherit_parts``.

        Only the parts containing matches are rewritten, into a single part that also holds any replacement rows
        from ``instead``. Rows superseded by the deleted ones reappear unless they are also deleted or superseded.
        """
        parts = self._parts(draft)
        affected_parts = [
            part
            for part in parts
            if not self._scan(draft, _get_part_paths(draft, [part]))
            .filter(condition)
            .isEmpty()
        ]
        if affected_parts:
            retained_df = self._scan(
                draft, _get_part_paths(draft, affected_parts)
            ).filter(f"({condition}) IS NOT TRUE")
            retained_df = (
                retained_df if instead is None else retained_df.unionByName(instead)
            )
            unaffected_parts = [part for part in parts if part not in affected_parts]
            draft.facts["parts"][self.name] = [
                self._write_merged(draft, retained_df),
                *unaffected_parts,
            ]

    def _parts(self, version: Version) -> list[Part]:
        return [Part(*entry) for entry in version.facts["parts"][self.name]]

    def _write_merged(self, draft: Version, rows: DataFrame) -> Part:
        return self._write_part(
            draft,
            f"{self.name}{_MERGED_SUFFIX}",
            self.reduce(rows),
            rows.count() if self.key else None,
        )

    def _write_part(
        self, draft: Version, table: str, rows: DataFrame, at_most: int | None
    ) -> Part:
        num_buckets = (
            bucket_count(rows.count() if at_most is None else at_most)
            if self.key
            else 1
        )
        if num_buckets == 1:
            self.write(draft, rows, table)
        else:
            write_buckets(draft, rows, table, self.key, num_buckets)
        return Part(
            draft.path(table).removeprefix(f"{draft.root}/"),
            draft.size_bytes(table),
            num_buckets,
        )

    def _scan(self, version: Version, paths: list[str]) -> DataFrame:
        return read_folders(version.spark, version.schema(self.name), paths)

    def _reduced(self, version: Version, rows: DataFrame) -> DataFrame:
        return self.reduce(rows) if len(self._parts(version)) > 1 else rows


def inherit_parts(draft: Version, previous: Version) -> None:
    """Initialize a draft with the metadata and multipart tables of ``previous``, allowing a partial update."""
    draft.facts = copy.deepcopy(previous.facts)
    draft.schemas = {name: previous.schemas[name] for name in previous.facts["parts"]}


def live_folders(version: Version) -> list[str]:
    """Return all directories a version references, including inherited parts. Any others can be expired."""
    multipart_tables = version.facts.get("parts", {})
    merged_names = {f"{name}{_MERGED_SUFFIX}" for name in multipart_tables}
    snapshot_paths = [
        version.path(name)
        for name in version.schemas.keys() - multipart_tables - merged_names
    ]
    return sorted(
        [
            *snapshot_paths,
            *(
                path
                for name in multipart_tables
                for path in MultipartTable(name).paths(version)
            ),
        ]
    )


def _get_part_paths(version: Version, parts: list[Part]) -> list[str]:
    return [f"{version.root}/{part.folder}" for part in parts]


def _count_parts_to_merge(sizes: list[int]) -> int:
    """Count the newest two parts, then each older one while it is at most twice the total size of the newer ones."""
    count = 2
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return count
