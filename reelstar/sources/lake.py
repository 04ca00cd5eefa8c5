"""Named Parquet tables under one root directory.

A table is a directory of Parquet files plus a commit record, `_table.json`, that is written last.
Only a directory with a commit record counts as a table, so a write that was interrupted or failed
validation is never read. The record also stores which run wrote the table and its check results.

Versions alternate between the table's directory and a spare one, so the next version can be
computed from the current one, and a failure at any point leaves the table unchanged.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstar.errors import MissingTableError, StaleTableError
from reelstar.run import Run
from reelstar.session import apply_session_defaults, new_scratch_path
from reelstar.sources import metastore
from reelstar.sources.files import HadoopFiles

log = logging.getLogger(__name__)

RECORD_FILE = "_table.json"
SPARE_SUFFIX = ".spare"
PART_PREFIX = "part="

# Parquet codec. Sequences of surrogate keys compress far better with zstd than with Snappy.
COMPRESSION = "zstd"

# Directory with one marker file per catalog namespace in which the lake's tables are registered.
NAMESPACES = "_namespaces"

# Validates the rows just written and returns the results, or raises to abort the commit.
TableInspector = Callable[[DataFrame], dict[str, Any]]


@dataclass(frozen=True)
class TableRecord:
    """Metadata for a committed table version or partition."""

    folder: str
    version: int
    # The run that loaded the table, and the one that last revised it, if any.
    run_id: str
    user: str
    attempt: int
    revised_by: str | None = None
    findings: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    # Each overwrite gets a new build ID and may reassign surrogate keys; a revision keeps them.
    build: str = ""
    # Build IDs of the tables that this table's foreign keys reference.
    built_on: dict[str, str] = field(default_factory=dict)
    # Whether the data is self-contained and can be exposed in the SQL catalog.
    listed: bool = True
    # The original load's row count, saved when a revision replaces `findings`.
    loaded_rows: int | None = None

    @property
    def rows_at_load(self) -> int | None:
        return (
            self.findings.get("row_count")
            if self.loaded_rows is None
            else self.loaded_rows
        )

    @property
    def loaded_by(self) -> Run:
        return Run.from_id(self.run_id, self.user)


class Lake:
    """Reads and writes the tables under `root`, attributing writes to one run and attempt.

    `root` defaults to a new scratch directory inside the cluster's shared directory. `run` defaults
    to a new run starting now.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run: Run | None = None,
        attempt: int = 1,
    ):
        self.spark = apply_session_defaults(spark)
        self.files = HadoopFiles(spark)
        self.root = (
            self.files.absolute(root) if root else new_scratch_path(spark, "lake")
        )
        self.run = run or Run.now()
        self.attempt = attempt
        self._identity = hashlib.sha256(self.root.encode()).hexdigest()[:12]

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def record(self, table: str) -> TableRecord | None:
        """Return the commit record of the table's latest version, if any."""
        records = filter(
            None, (self._record_in(table), self._record_in(table + SPARE_SUFFIX))
        )
        return max(records, key=lambda record: record.version, default=None)

    def require(self, table: str) -> TableRecord:
        """Return the commit record, raising if the table is missing or has stale foreign keys."""
        record = self.record(table)
        if record is None:
            raise MissingTableError(f"{self.root} holds no complete table {table}")
        if rebuilt := self._rebuilt_since(record):
            raise StaleTableError(
                f"{table} in {self.root} holds keys of an earlier {' and '.join(rebuilt)}; "
                "resume the refresh or build the table again"
            )
        return record

    def holds(self, table: str) -> bool:
        """Check whether the table is committed and its foreign keys are not stale."""
        record = self.record(table)
        return record is not None and not self._rebuilt_since(record)

    def read(self, table: str) -> DataFrame:
        return self.load([self.require(table)])

    def load(self, records: Iterable[TableRecord]) -> DataFrame:
        """Read the data for one or more commit records that share a schema."""
        records = list(records)
        reader = self.spark.read.schema(StructType.fromJson(records[0].schema))
        return reader.parquet(*(self.path(record.folder) for record in records))

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        inspector: TableInspector | None = None,
        built_on: Mapping[str, str] | None = None,
    ) -> TableRecord:
        """Write `df` as a new build of the table, with foreign keys to the builds in `built_on`."""
        record = self._new_record(*self._next_version(table, self.record(table)))
        return self._write(
            table, replace(record, built_on=dict(built_on or {})), df, inspector
        )

    def revise(
        self,
        table: str,
        df: DataFrame,
        inspector: TableInspector | None = None,
        renumbered: bool = False,
    ) -> TableRecord:
        """Write the next version of a table whose existing keys remain valid.

        If its surrogate keys are `renumbered`, it gets a new build ID but keeps its load metadata.
        """
        latest = self.require(table)
        folder, version = self._next_version(table, latest)
        revision = replace(
            latest,
            folder=folder,
            version=version,
            revised_by=self.run.id,
            build=uuid.uuid4().hex if renumbered else latest.build,
            loaded_rows=latest.rows_at_load,
        )
        return self._write(table, revision, df, inspector)

    def append(
        self,
        table: str,
        partition: str,
        df: DataFrame,
        inspector: TableInspector | None = None,
        listed: bool = True,
    ) -> TableRecord:
        """Add `df` to an append-only table as `partition`, unless it is already committed.

        Naming partitions after the run or batch that writes them makes retries idempotent.
        """
        record = replace(
            self._new_record(f"{table}/{PART_PREFIX}{partition}"), listed=listed
        )
        return self._record_in(record.folder) or self._write(
            table, record, df, inspector
        )

    def part_names(self, table: str) -> list[str]:
        """Return an append-only table's sorted partition names, including uncommitted ones."""
        names = self.files.children(self.path(table))
        return [
            name.removeprefix(PART_PREFIX)
            for name in names
            if name.startswith(PART_PREFIX)
        ]

    def part(self, table: str, partition: str) -> TableRecord | None:
        """Return a partition's commit record, or None if it is not committed."""
        return self._record_in(f"{table}/{PART_PREFIX}{partition}")

    def parts(self, table: str) -> dict[str, TableRecord]:
        """Return the records of an append-only table's committed partitions, sorted by name."""
        records = {
            partition: self.part(table, partition)
            for partition in self.part_names(table)
        }
        return {partition: record for partition, record in records.items() if record}

    def read_parts(self, table: str, like: DataFrame) -> DataFrame:
        """Read all committed partitions, or return an empty DataFrame with the schema of `like`."""
        partitions = self.parts(table)
        return self.load(partitions.values()) if partitions else like.limit(0)

    def create_namespace(self, purpose: str, name: str | None = None) -> str:
        """Create a catalog namespace in the lake. The default name is unique to this lake."""
        name = name or f"{purpose}_{self._identity}"
        metastore.create_namespace(self.spark, name, self.path(purpose))
        return name

    def register(self, namespace: str | None = None) -> str:
        """Register the tables in a catalog namespace for SQL access and return the namespace.

        Tables and versions written later are registered there as soon as they are committed.
        """
        namespace = self.create_namespace("lake", namespace)
        if not self.files.exists(marker := f"{self._markers()}/{namespace}"):
            self.files.publish_text(marker, "")
        for table in {
            name.removesuffix(SPARE_SUFFIX) for name in self.files.children(self.root)
        }:
            partitions = (
                self.part(table, partition) for partition in self.part_names(table)
            )
            if record := self.record(table) or next(filter(None, partitions), None):
                self._show(namespace, table, record)
        return namespace

    def _markers(self) -> str:
        # Keyed by the root path's hash, so a copied lake cannot take over the original's namespaces.
        return self.path(f"{NAMESPACES}/{self._identity}")

    def _show(self, namespace: str, table: str, record: TableRecord) -> None:
        if record.listed and table.isidentifier():
            folder = self.path(record.folder.partition(f"/{PART_PREFIX}")[0])
            schema = StructType.fromJson(record.schema)
            metastore.register_external_table(
                self.spark, f"{namespace}.{table}", folder, schema
            )

    def _rebuilt_since(self, record: TableRecord) -> list[str]:
        return [
            table
            for table, build_id in record.built_on.items()
            if getattr(self.record(table), "build", None) != build_id
        ]

    def _next_version(self, table: str, latest: TableRecord | None) -> tuple[str, int]:
        if latest is None:
            return table, 1
        return (
            table + SPARE_SUFFIX if latest.folder == table else table
        ), latest.version + 1

    def _record_in(self, folder: str) -> TableRecord | None:
        record_path = f"{self.path(folder)}/{RECORD_FILE}"
        if not self.files.exists(record_path):
            return None
        return TableRecord(**json.loads(self.files.read_text(record_path)))

    def _new_record(self, folder: str, version: int = 1) -> TableRecord:
        build_id = uuid.uuid4().hex
        return TableRecord(
            folder, version, self.run.id, self.run.user, self.attempt, build=build_id
        )

    def _write(
        self,
        table: str,
        record: TableRecord,
        df: DataFrame,
        inspector: TableInspector | None,
    ) -> TableRecord:
        path = self.path(record.folder)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        findings = (
            inspector(self.spark.read.schema(df.schema).parquet(path))
            if inspector
            else {}
        )
        record = replace(record, findings=findings, schema=df.schema.jsonValue())
        self.files.publish_text(f"{path}/{RECORD_FILE}", json.dumps(asdict(record)))
        log.info("stored %s: %s", record.folder, findings)
        for namespace in self.files.children(self._markers()):
            if self.spark.catalog.databaseExists(namespace):
                self._show(namespace, table, record)
        return record
