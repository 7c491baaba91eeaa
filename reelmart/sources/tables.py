"""Parquet tables with atomic commits.

A table is a list of Parquet directories, called parts. Each write creates new parts with Spark, then commits a new list.
"""

from __future__ import annotations

import copy
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmart.sources import files
from reelmart.sources.commits import LOG_FOLDER, CommitLog, new_folder_name
from reelmart.sources.layout import TableLayout, Partitioning

_DATA_FOLDER = "data"

# Maps each part's path to its partition value, or to None if the part is unpartitioned.
Parts = dict[str, int | None]
Partitions = Collection[int | None]
CommitMetadata = Mapping[str, Any]


class Table:
    """A table pinned to the version that was current when it was opened or last written through this instance.

    A write raises `ConcurrentWriteError` if another job has committed since. `notes` holds small metadata values that
    are committed atomically with the data, which lets jobs track their progress. Once a table has been written with a
    partitioning scheme, all subsequent writers use that scheme.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout = TableLayout()
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._log = CommitLog(spark, self.location)
        self.version = self._log.latest_version()
        self._state = self._state_at(self.version)
        stored_partitioning = self._state.get("partitioning")
        self.layout = (
            replace(layout, partitioning=Partitioning(*stored_partitioning))
            if stored_partitioning
            else layout
        )
        if not self.exists and set(files.list_names(spark, self.location)) - {
            _DATA_FOLDER,
            LOG_FOLDER,
        }:
            raise ValueError(
                f"{location} holds files that are no table. Adopt them into a new location first."
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def description(self) -> str:
        return self._state["description"]

    @property
    def notes(self) -> CommitMetadata:
        return self._state["notes"]

    @property
    def partitions(self) -> list[int]:
        return sorted(set(self._state["parts"].values()) - {None})

    def reopened(self) -> Table:
        """Return a new instance of this table at its latest version."""
        return Table(self.spark, self.location, self.layout)

    def without_appends(self, versions: Iterable[int]) -> Table:
        """Return a copy without the parts added by `versions`. The removal is only committed by the copy's next write."""
        added_parts = [
            self._state_at(v)["parts"].keys() - self._state_at(v - 1)["parts"].keys()
            for v in versions
        ]
        reverted_table = copy.copy(self)
        reverted_table._state = {
            **self._state,
            "parts": self._parts_but(set().union(*added_parts)),
        }
        return reverted_table

    def partitions_of(self, rows: DataFrame) -> set[int | None]:
        """Return the distinct partition values of `rows`."""
        partition_expr = (
            self.layout.partitioning.number if self.layout.partitioning else "NULL"
        )
        return {
            value for (value,) in rows.selectExpr(partition_expr).distinct().collect()
        }

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are never listed."""
        return self._scan(self._parts_in(partitions))

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the parts added and of the parts removed since `version`."""
        previous_parts = self._state_at(version)["parts"].keys()
        current_parts = self._state["parts"].keys()
        return self._scan(current_parts - previous_parts), self._scan(
            previous_parts - current_parts
        )

    def create(self, schema: StructType, adopt: str | None = None) -> Table:
        """Create the table if it does not exist, either empty or by registering the Parquet files at `adopt` in place."""
        if not self.exists:
            self._commit(
                {files.qualify_path(self.spark, adopt): None} if adopt else {}, schema
            )
        return self

    def add_column(self, column: StructField) -> None:
        """Add a column to the schema if it is missing. Spark reads it as null from files that lack it."""
        if column.name not in self._schema().names:
            self._commit(self._state["parts"], StructType([*self._schema(), column]))

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        already_spread: bool = False,
    ) -> Table:
        """Overwrite the table with `rows`. Set `already_spread` if `layout.spread` has already been applied to them."""
        rows = self.layout.described(rows)
        self._commit(self._write(rows, already_spread), rows.schema, notes)
        return self

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        replacing: Partitions = (),
    ) -> int:
        """Append `rows`, overwriting the `replacing` partitions, and return the row count. No-op writes skip the commit."""
        rows = self._fitted(rows)
        added_parts = self._write(rows)
        row_count = self._scan(added_parts, rows.schema).count()
        if row_count or notes or replacing or not self.exists:
            self._commit(
                self._parts_but(self._parts_in(replacing))
                | (added_parts if row_count else {}),
                rows.schema,
                notes,
            )
        if not row_count:
            for part in added_parts:
                files.remove_folder(self.spark, self._path(part))
        return row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        notes: CommitMetadata | None = None,
        *,
        already_spread: bool = False,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving files in other partitions untouched."""
        rows = self._fitted(rows)
        added_parts = self._write(rows, already_spread)
        if unexpected_partitions := set(added_parts.values()) - set(partitions):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        self._commit(
            self._parts_but(self._parts_in(partitions)) | added_parts,
            rows.schema,
            notes,
        )

    def unused_folders(self) -> list[str]:
        """List directories used only by older versions or aborted writes. Cleanup is left to the table's owner."""
        referenced = {
            part.split("/")[1]
            for part in self._state["parts"]
            if part.startswith(f"{_DATA_FOLDER}/")
        }
        names = files.list_names(self.spark, f"{self.location}/{_DATA_FOLDER}")
        return [
            f"{self.location}/{_DATA_FOLDER}/{name}"
            for name in names
            if name not in referenced
        ]

    def _state_at(self, version: int) -> dict[str, Any]:
        return (
            self._log.read(version)
            if version
            else {"description": "", "parts": {}, "notes": {}}
        )

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return StructType.fromJson(self._state["schema"])

    def _path(self, part: str) -> str:
        return (
            f"{self.location}/{part}" if part.startswith(f"{_DATA_FOLDER}/") else part
        )

    def _parts_in(self, partitions: Partitions | None) -> set[str]:
        return {
            part
            for part, value in self._state["parts"].items()
            if partitions is None or value in partitions
        }

    def _parts_but(self, excluded_parts: set[str]) -> Parts:
        return {
            part: value
            for part, value in self._state["parts"].items()
            if part not in excluded_parts
        }

    def _scan(
        self, parts: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema()
        if paths := [self._path(part) for part in sorted(parts)]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
            for field in schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def _fitted(self, rows: DataFrame) -> DataFrame:
        if not self.exists:
            return self.layout.described(rows)
        table_schema = self._schema()
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.location} has the columns {expected_dtypes}, not {dict(rows.dtypes)}."
            )
        return rows.select(
            *(
                F.col(field.name).alias(field.name, metadata=field.metadata)
                for field in table_schema
            )
        )

    def _write(self, rows: DataFrame, already_spread: bool = False) -> Parts:
        part = f"{_DATA_FOLDER}/{new_folder_name(self.version + 1)}"
        self.layout.write(
            rows if already_spread else self.layout.spread(rows), self._path(part)
        )
        if not self.layout.partitioning:
            return {part: None}
        partition_dirs = [
            name
            for name in files.list_names(self.spark, self._path(part))
            if "=" in name
        ]
        if not partition_dirs:
            files.remove_folder(self.spark, self._path(part))
        return {
            f"{part}/{name}": int(name.partition("=")[2]) for name in partition_dirs
        }

    def _commit(
        self, parts: Parts, schema: StructType, notes: CommitMetadata | None = None
    ) -> None:
        state = {
            "description": self.layout.description or self.description,
            "schema": schema.jsonValue(),
            "partitioning": self.layout.partitioning,
            "parts": parts,
            "notes": {**self.notes, **(notes or {})},
        }
        self._log.add(self.version + 1, state)
        self.version, self._state = self.version + 1, state
