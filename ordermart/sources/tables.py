"""Versioned tables with atomic writes.

Spark cannot overwrite a directory it is reading, and a failed overwrite loses both the old and the
new data. Each write therefore goes to a new subdirectory and is committed by publishing a small
JSON manifest that lists the table's subdirectories::

    fact_payment/_versions/00000002.json
    fact_payment/version=00000001-5f0c19ab/...
    fact_payment/version=00000002-c41d77e0/...

This module never deletes data; subdirectories missing from the latest manifest are ignored.
Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import dropwhile, zip_longest
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.frames import empty_frame
from ordermart.schemas.types import TEXT, extended
from ordermart.sources.files import (
    create_text_atomically,
    find_last_match,
    matches,
    read_text,
)
from ordermart.sources.parquet import COMPRESSION_OPTIONS, get_encoding_options

VERSION = "version"


@dataclass(frozen=True)
class TableWrite:
    """Metadata for a single write to a table.

    Attributes:
        folder: the output subdirectory; names sort in write order.
        label: the load or micro-batch that produced the write.
        is_full: whether this is a full snapshot, so earlier parts can be skipped.
        counts: row counts collected during the write.
        inputs: fingerprints of the source data.
    """

    folder: str
    label: str
    is_full: bool = False
    counts: Mapping[str, int] = field(default_factory=dict)
    inputs: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version.

    Attributes:
        parts: the table's writes, oldest first.
        withdrawn: rolled-back writes, retained so their surrogate keys can be reused.
        last_key: the highest surrogate key ever assigned.
    """

    number: int = 0
    parts: tuple[TableWrite, ...] = ()
    withdrawn: tuple[TableWrite, ...] = ()
    last_key: int = 0

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version published at `path`, or an empty one if there is none."""
        manifest_path = find_last_match(spark, f"{path}/_versions/*.json")
        if manifest_path is None:
            return cls()
        manifest = json.loads(read_text(spark, manifest_path))
        for name in ("parts", "withdrawn"):
            manifest[name] = tuple(TableWrite(**part) for part in manifest[name])
        return cls(**manifest)

    @property
    def live_parts(self) -> tuple[TableWrite, ...]:
        """The parts holding current data: the latest full snapshot and all later writes."""
        start = max((i for i, part in enumerate(self.parts) if part.is_full), default=0)
        return self.parts[start:]


@dataclass(frozen=True, kw_only=True)
class VersionedTable:
    """One version of a stored table.

    Writes return a draft of the next version, which can be read and validated like any other.
    The draft is not visible to other readers until `publish` commits it.
    """

    spark: SparkSession
    path: str
    version: TableVersion
    is_draft: bool = False

    def labels(self) -> list[str]:
        """Return the labels of the table's writes, oldest first."""
        return [part.label for part in self.version.parts]

    def has(self, label: str) -> bool:
        """Return whether the load or batch with this label has already been written."""
        return label in self.labels()

    def publish(self) -> Self:
        """Commit a draft as the current version. Fails if another writer committed first."""
        if self.is_draft:
            manifest_path = f"{self.path}/_versions/{self.version.number:08d}.json"
            create_text_atomically(
                self.spark, manifest_path, json.dumps(asdict(self.version), indent=1)
            )
        return replace(self, is_draft=False)

    def without(self, labels: Collection[str]) -> Self:
        """Return a draft with the given loads rolled back. They must be the most recent loads."""
        parts = self.version.parts
        start = next((i for i, part in enumerate(parts) if part.label in labels), None)
        if start is None:
            return self
        if later_labels := [
            p.label for p in parts[start:] if p.label and p.label not in labels
        ]:
            raise ValueError(
                f"cannot take back {parts[start].label}: {later_labels} were loaded after it"
            )
        latest_by_label = {
            p.label: p for p in self.version.withdrawn + parts[start:] if p.label
        }
        return self._drafted(
            parts=parts[:start], withdrawn=tuple(latest_by_label.values())
        )

    def following(self, labels: Sequence[str]) -> Self:
        """Return a draft rolled back to the longest common prefix of its loads and `labels`.

        Used for tables derived incrementally from an upstream table that may have rerun loads.
        """
        pairs = zip_longest(filter(None, self.labels()), labels)
        return self.without(
            {label for label, _ in dropwhile(lambda p: p[0] == p[1], pairs)}
        )

    def as_after(self, label: str | None) -> Self:
        """Return the table as of a load, for reading only; unchanged if `label` is None."""
        if label is None:
            return self
        parts = self.version.parts[: self.labels().index(label) + 1]
        return replace(self, version=replace(self.version, parts=parts))

    def folders(self) -> list[str]:
        """Return the paths of this version's data directories."""
        return [f"{self.path}/{part.folder}" for part in self.version.live_parts]

    @property
    def _next_number(self) -> int:
        return self.version.number + (0 if self.is_draft else 1)

    def _drafted(self, **changes: object) -> Self:
        version = replace(self.version, number=self._next_number, **changes)
        return replace(self, version=version, is_draft=True)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        sequence_id = f"{self._next_number:08d}-{len(self.version.parts):06d}"
        folder = f"{VERSION}={sequence_id}-{uuid4().hex[:8]}"
        writer = df.write.options(
            **get_encoding_options(df.schema), **COMPRESSION_OPTIONS
        )
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _scan(
        self, folders: Iterable[str], schema: StructType, subdir: str = ""
    ) -> DataFrame:
        base_path = f"{self.path}/{subdir}".rstrip("/")
        paths = [f"{base_path}/{folder}" for folder in folders]
        schema = extended(schema, **{VERSION: TEXT})
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.load(paths, "parquet", schema, basePath=base_path)


@dataclass(frozen=True, kw_only=True)
class UnkeyedTable(VersionedTable):
    """A table without a key that supports overwrite and append."""

    schema: StructType
    partition_by: Sequence[str]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Open the current version of the table at `path`; empty if it does not exist yet."""
        latest = TableVersion.newest(spark, path)
        return cls(
            spark=spark,
            path=path,
            version=latest,
            schema=schema,
            partition_by=partition_by,
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read this version, optionally limited to the rows written under `label`."""
        folders = [
            part.folder
            for part in self.version.live_parts
            if label in (None, part.label)
        ]
        return self._scan(folders, self.schema).select(*self.schema.fieldNames())

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted subdirectories that this version does not read."""
        stored_paths = matches(self.spark, f"{self.path}/{VERSION}=*")
        names = {path.rpartition("/")[2] for path in stored_paths}
        return sorted(names - {part.folder for part in self.version.live_parts})

    def all_stored(self) -> DataFrame:
        """Read every subdirectory, flagging this version's rows with `is_current`."""
        live_folders = [part.folder for part in self.version.live_parts]
        df = self._scan([*live_folders, *self.unused_folders()], self.schema)
        is_current = F.concat(F.lit(f"{VERSION}="), VERSION).isin(live_folders)
        return df.select(*self.schema.fieldNames(), is_current.alias("is_current"))

    def replaced(self, df: DataFrame, label: str = "") -> Self:
        """Return a draft with the table's contents overwritten by `df`."""
        return self._drafted(
            parts=(TableWrite(self._write_rows(df), label, is_full=True),)
        )

    def appended(
        self, df: DataFrame, label: str, counts: Mapping[str, int] | None = None
    ) -> Self:
        """Return a draft with `df` appended. No-op if `label` has already been written."""
        if self.has(label):
            return self
        part = TableWrite(self._write_rows(df), label, counts=counts or {})
        return self._drafted(parts=(*self.version.parts, part))

    def _write_rows(self, df: DataFrame) -> str:
        return self._write(df.to(self.schema), self.partition_by)


def overwrite_table(df: DataFrame, path: str) -> UnkeyedTable:
    """Overwrite the table at `path` with `df` and publish the new version."""
    return UnkeyedTable.open(df.sparkSession, path, df.schema).replaced(df).publish()
