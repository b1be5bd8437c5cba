"""Partitioned Parquet tables with atomic commits.

Spark cannot overwrite Parquet that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to a new folder, and only then is the list of the table's active
partition folders committed. An upsert replaces only the affected partitions.

A table supports one writer at a time; a concurrent writer fails on commit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.errors import WearlineError
from wearline.operators.constraints import (
    Violations,
    enforce_constraints,
    violation_counts,
)
from wearline.operators.joins import anti_join_keys
from wearline.schema import TABLES_BY_NAME, Table, to_struct_type
from wearline.session import checkpoint_to_shared_dir, new_work_dir
from wearline.sources.folders import Folder, CommitLog
from wearline.sources.partitions import (
    get_partition_expressions,
    parse_partition_values,
    read_partitions,
    source_column,
    write_partitions,
)

# An upsert compacts the affected partitions if there are few of them or they average many files.
_SMALL_PARTITION_COUNT = 8
_MANY_FILES_PER_PARTITION = 12


class UnknownTableError(WearlineError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot. ``adopted`` is an external path that is read until the first write."""

    number: int
    schema: StructType
    layout: Mapping[str, str]
    folders: Sequence[str] = ()
    adopted: str | None = None
    greatest_id: int = 0
    token: str | None = None


class Warehouse:
    """A collection of versioned tables under one root folder.

    Every write to a declared table is validated against its constraints and rejected entirely on
    any violation. Every write accepts an optional idempotency ``token`` that is stored with the
    commit. A job that may be retried can call :meth:`has_applied` to check whether its write has
    already been committed.

    A write shuffles its rows by partition unless they are ``clustered``: derived from stored
    tables, with the engines of each :meth:`engine_range` co-located.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).absolute()

    def version(self, table: str) -> int:
        """Return the table's number of commits, or 0 if it does not exist."""
        return self._history(table).length()

    def exists(self, table: str) -> bool:
        return self.version(table) > 0

    def tables(self) -> list[str]:
        return [name for name in (self.root / "tables").names() if self.exists(name)]

    def has_applied(self, table: str, token: str) -> bool:
        """Return whether the table's latest write was committed with ``token``."""
        return self.exists(table) and self._current(table).token == token

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot; later writes do not affect the result."""
        return self._scan(table, self._current(table))

    def read_near(self, table: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions matching ``rows``; whole series if they have no cycle column."""
        snapshot = self._current(table)
        pruning_columns = [
            name for name in snapshot.layout if source_column(name) in rows.columns
        ]
        if pruning_columns and not snapshot.adopted:
            partitions_df = rows.selectExpr(
                *(f"{snapshot.layout[name]} AS {name}" for name in pruning_columns)
            )
            snapshot = _prune_partitions(
                snapshot, [row.asDict() for row in partitions_df.distinct().collect()]
            )
        return self._scan(table, snapshot)

    def engine_range(self, table: str) -> Column:
        """Return the ``engine_id_range`` partition expression of a declared table."""
        return F.expr(
            self._current(table, TABLES_BY_NAME[table].schema).layout["engine_id_range"]
        )

    def next_id(self, table: str) -> int:
        """Return one more than the highest id ever stored in a table with an id column."""
        return self._greatest_id(table, self._current(table)) + 1

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def create(
        self, table: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(table):
            self._publish(table, self._unpublished(table, schema, partition_by))

    def adopt(self, table: str, path: str, schema: StructType | str) -> None:
        """Create a table from existing Parquet data, partitioned or not, which stays read-only."""
        source_path = Folder(self.spark, path).absolute().path
        self._publish(
            table, replace(self._unpublished(table, schema), adopted=source_path)
        )

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        token: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Replace the data, and the schema unless it is declared. Return the written rows."""
        table_spec = TABLES_BY_NAME.get(table, Table(table, rows.schema))
        snapshot = replace(
            self._current(table, table_spec.schema),
            schema=table_spec.schema,
            adopted=None,
        )
        rows = enforce_constraints(
            _conform_to_schema(rows, snapshot.schema), table_spec
        )
        new_snapshot = replace(
            snapshot, folders=self._write(table, snapshot, rows, clustered), token=token
        )
        written_df = self._scan(table, new_snapshot)
        if table_spec.key:
            new_snapshot, _, _ = self._admit(table, new_snapshot, written_df)
        self._publish(table, new_snapshot)
        return written_df

    def append(
        self,
        table: str,
        rows: DataFrame,
        token: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Append rows, creating the table if needed. Return the written rows.

        For ``clustered`` rows, only the constrained columns are computed until validation passes.
        """
        snapshot = self._current(table, rows.schema)
        clustered = clustered and not snapshot.adopted
        rows = _conform_to_schema(rows, snapshot.schema)
        rows = rows if clustered else checkpoint_to_shared_dir(rows)
        if table in TABLES_BY_NAME:
            snapshot, _, _ = self._admit(table, snapshot, rows, beside_stored=True)
        if clustered:
            appended = replace(
                snapshot, folders=self._write(table, snapshot, rows, clustered)
            )
            rows = self._scan(table, appended)
            snapshot = replace(snapshot, folders=[*snapshot.folders, *appended.folders])
        elif not rows.isEmpty():
            output_df = (
                rows.union(self._scan(table, snapshot)) if snapshot.adopted else rows
            )
            folders = [*snapshot.folders, *self._write(table, snapshot, output_df)]
            snapshot = replace(snapshot, folders=folders, adopted=None)
        self._publish(table, replace(snapshot, token=token))
        return rows

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        token: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Insert rows, replacing all existing rows with the same key. Return the written rows.

        Existing rows whose key is in ``replacing`` are also deleted, even without a replacement.
        """
        snapshot = self._current(table, rows.schema)
        if not set(map(source_column, snapshot.layout)) <= set(key):
            raise ValueError(
                f"The key {key} does not say which partition of {table} a row is in."
            )
        rows = _conform_to_schema(rows, snapshot.schema)
        added_folders = []
        if clustered:
            table_spec = TABLES_BY_NAME.get(table, Table(table, snapshot.schema))
            added_folders = self._write(
                table, snapshot, enforce_constraints(rows, table_spec), clustered
            )
            rows = self._scan(
                table, replace(snapshot, folders=added_folders, adopted=None)
            )
            pending_df = rows.limit(0)
        else:
            rows = pending_df = checkpoint_to_shared_dir(rows)
        has_other_key = table in TABLES_BY_NAME and set(
            TABLES_BY_NAME[table].key
        ) != set(key)
        snapshot, partitions, key_count = self._admit(
            table, snapshot, rows, beside_stored=has_other_key
        )
        keys_df = rows.select(*key)
        if replacing is not None:
            keys_df = checkpoint_to_shared_dir(keys_df.union(replacing.select(*key)))
            counts = (
                keys_df.withColumns(_to_partition_columns(snapshot.layout))
                .groupBy(*snapshot.layout)
                .count()
                .collect()
            )
            partitions = [row.asDict() for row in counts]
            key_count = sum(row["count"] for row in counts)
        if key_count:
            affected = _prune_partitions(snapshot, partitions)
            rewritten_folders = self._rewrite(
                table, affected, keys_df, key_count, pending_df
            )
            unchanged_folders = sorted(
                set(snapshot.folders).difference(affected.folders)
            )
            snapshot = replace(
                snapshot,
                folders=[*unchanged_folders, *rewritten_folders, *added_folders],
                adopted=None,
            )
        if key_count or token or not snapshot.number:
            self._publish(table, replace(snapshot, token=token))
        return rows

    def _rewrite(
        self,
        table: str,
        affected: _TableVersion,
        delete_keys: DataFrame,
        key_count: int,
        rows: DataFrame,
    ) -> list[str]:
        """Rewrite the ``affected`` partitions, removing ``delete_keys`` and adding ``rows``.

        In a large rewrite, the retained rows are copied to the new files without a shuffle.
        """
        existing_df = self._scan(table, affected)
        unshuffled_df, shuffled_df = anti_join_keys(existing_df, delete_keys, key_count)
        rows = rows.unionByName(shuffled_df)
        partition_count = len({folder.partition("/")[2] for folder in affected.folders})
        if (
            partition_count <= _SMALL_PARTITION_COUNT
            or len(existing_df.inputFiles())
            >= partition_count * _MANY_FILES_PER_PARTITION
        ):
            return self._write(table, affected, rows.unionByName(unshuffled_df))
        copied_folders = self._write(
            table,
            affected,
            _conform_to_schema(unshuffled_df, affected.schema),
            clustered=True,
        )
        return [*copied_folders, *self._write(table, affected, rows)]

    def _admit(
        self,
        table: str,
        snapshot: _TableVersion,
        rows: DataFrame,
        beside_stored: bool = False,
    ) -> tuple[_TableVersion, list[dict], int]:
        """Validate ``rows`` against the table's constraints.

        Return ``snapshot`` with its highest id updated, the rows' partitions, and the row count.
        """
        table_spec = TABLES_BY_NAME.get(table, Table(table, snapshot.schema))
        counts = violation_counts(
            rows, table_spec, _to_partition_columns(snapshot.layout)
        ).collect()
        may_conflict = beside_stored and bool(snapshot.folders or snapshot.adopted)
        if table_spec.id_column:
            max_existing_id = self._greatest_id(table, snapshot)
            ids = [row_id for row in counts for row_id in row.ids if row_id is not None]
            may_conflict &= any(row_id <= max_existing_id for row_id in ids)
            snapshot = replace(snapshot, greatest_id=max([max_existing_id, *ids]))
        partitions = [row.asDict() for row in counts]
        if may_conflict:
            existing_df = self._scan(
                table,
                (
                    snapshot
                    if table_spec.id_column
                    else _prune_partitions(snapshot, partitions)
                ),
            )
            counts = violation_counts(rows, table_spec, {}, existing_df).collect()
        violations = Violations.total(counts)
        violations.refuse_if_any(table)
        return snapshot, partitions, violations.offered_rows

    def _greatest_id(self, table: str, snapshot: _TableVersion) -> int:
        if not snapshot.adopted:
            return snapshot.greatest_id
        return (
            self._scan(table, snapshot)
            .agg(F.max(TABLES_BY_NAME[table].id_column))
            .first()[0]
            or 0
        )

    def _folder(self, table: str) -> Folder:
        if not table.isidentifier():
            raise ValueError(f"Not a table name: {table!r}")
        return self.root / "tables" / table

    def _history(self, table: str) -> CommitLog:
        return CommitLog(self._folder(table) / "versions")

    def _unpublished(
        self, table: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> _TableVersion:
        table_spec = TABLES_BY_NAME.get(
            table, Table(table, to_struct_type(schema), partition_by=partition_by)
        )
        return _TableVersion(
            0,
            table_spec.schema,
            get_partition_expressions(self.spark, table_spec.partition_by),
        )

    def _current(
        self, table: str, default_schema: StructType | None = None
    ) -> _TableVersion:
        version, record = self._history(table).latest()
        if record is not None:
            return _TableVersion(
                version, **record | {"schema": StructType.fromJson(record["schema"])}
            )
        if default_schema is None:
            raise UnknownTableError(f"There is no table {table} in {self.root.path}")
        return self._unpublished(table, default_schema)

    def _publish(self, table: str, snapshot: _TableVersion) -> None:
        """Commit ``snapshot`` as the next version; its ``number`` is still the base version's."""
        record = vars(snapshot) | {"schema": snapshot.schema.toNullable().jsonValue()}
        self._history(table).publish(record.pop("number") + 1, record)

    def _scan(self, table: str, snapshot: _TableVersion) -> DataFrame:
        if snapshot.adopted:
            df = self.spark.read.schema(snapshot.schema).parquet(snapshot.adopted)
            return df.selectExpr(*(f"`{name}`" for name in snapshot.schema.names))
        data_dir = self._folder(table) / "data"
        return read_partitions(
            data_dir, snapshot.folders, snapshot.schema, snapshot.layout
        )

    def _write(
        self,
        table: str,
        snapshot: _TableVersion,
        rows: DataFrame,
        clustered: bool = False,
    ) -> list[str]:
        return write_partitions(
            self._folder(table) / "data", rows, snapshot.layout, clustered
        )


class ScratchWarehouse(Warehouse):
    """A new single-user warehouse that deletes partitions as soon as they are replaced.

    A DataFrame read from a table is therefore valid only until that table's next write. Only
    folders written by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_work_dir(spark))
        self._written: dict[str, set[str]] = {}

    def _write(
        self,
        table: str,
        snapshot: _TableVersion,
        rows: DataFrame,
        clustered: bool = False,
    ) -> list[str]:
        folders = super()._write(table, snapshot, rows, clustered)
        self._written.setdefault(table, set()).update(folders)
        return folders

    def _publish(self, table: str, snapshot: _TableVersion) -> None:
        super()._publish(table, snapshot)
        written_folders = self._written.get(table, set())
        for folder in written_folders.difference(snapshot.folders):
            (self._folder(table) / "data" / folder).remove()
            written_folders.remove(folder)


def _to_partition_columns(layout: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in layout.items()}


def _prune_partitions(
    snapshot: _TableVersion, partitions: Sequence[Mapping]
) -> _TableVersion:
    """Return ``snapshot`` with only the folders whose values match one of ``partitions``."""
    columns = [name for name in snapshot.layout if partitions and name in partitions[0]]
    target_values = {
        tuple(str(partition[name]) for name in columns) for partition in partitions
    }
    folders = [
        f
        for f in snapshot.folders
        if tuple(map(parse_partition_values(f).get, columns)) in target_values
    ]
    return replace(snapshot, folders=folders)


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``. Audit timestamps default to the write time."""
    for name in (
        {"ingested_at", "created_at"}
        .intersection(schema.names)
        .difference(rows.columns)
    ):
        rows = rows.withColumn(name, F.current_timestamp())
    if missing := set(schema.names).difference(rows.columns):
        raise ValueError(f"The rows lack the columns {sorted(missing)}")
    return rows.to(schema.toNullable())
