"""Result tables with atomic multi-table commits.

Each change is written to a new directory of Parquet files, called a part. A small commit record,
written last, lists each table's parts and the job's progress. If a job fails before then, none of
its changes are visible to readers. Existing files are never modified or deleted::

    <folder>/_commits/0000000007.json
    <folder>/<table>/store_part=<sequence>-<unique name>/[in_month=2024-06-01/]part-*.parquet

Upserts are merge-on-read: only changed rows are written, so the cost scales with the size of the
change rather than the size of the table. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from countinghouse.functions.clock import truncate_to_day, truncate_to_month
from countinghouse.functions.frames import null_safe_join
from countinghouse.schema import DATE, TEXT, columns
from countinghouse.sources.days import DateRanges
from countinghouse.sources.filesystem import Location

MAX_PARTS = 24

_PART_COL = "store_part"
_DELETED_COL = "_deleted"
_MONTH_COL = "in_month"
# Spark cannot prune Parquet row groups on a TIMESTAMP_NTZ column, but it can on a derived date.
_DAY_COL = "in_day"


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a store.

    Tables with a ``key`` take upserts; tables without one take appends. ``dated_by`` names an
    immutable date or timestamp column, used to partition by month and prune reads by day.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partition_by: tuple[str, ...] = ()


class _Part(NamedTuple):
    name: str
    n_rows: int


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, folder: str, record: dict[str, Any]):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._record = record

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata recorded by the job."""
        return self._record["progress"]

    def holds(self, name: str) -> bool:
        return name in self._record["tables"]

    def table(self, name: str) -> StoredTable:
        """Return the definition the table was written with."""
        if not self.holds(name):
            raise FileNotFoundError(f"{self.folder} holds no finished table {name!r}")
        definition = self._record["tables"][name]["definition"]
        return StoredTable(
            **{**definition, "schema": StructType.fromJson(definition["schema"])}
        )

    def read(
        self, table: StoredTable | str, row_filter: DateRanges | Column | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by date or key. An unwritten table reads as empty."""
        table = self.table(table) if isinstance(table, str) else table
        parts = self._parts(table)
        if table.key and len(parts) > 1:
            changes_df = self._scan(table, parts[1:], row_filter)
            base_df = self._scan(table, parts[:1], row_filter)
            unchanged_df = null_safe_join(base_df, changes_df, table.key, "left_anti")
            rows = unchanged_df.unionByName(
                _get_latest_records(table, changes_df).where(~col(_DELETED_COL))
            )
        else:
            rows = self._scan(table, parts, row_filter)
        return rows.to(table.schema)

    def _parts(self, table: StoredTable) -> list[_Part]:
        entry = self._record["tables"].get(table.name, {"parts": []})
        return [_Part(*part) for part in entry["parts"]]

    def _scan(
        self,
        table: StoredTable,
        parts: list[_Part],
        row_filter: DateRanges | Column | None = None,
    ) -> DataFrame:
        internal_cols = {_DELETED_COL: BooleanType()} if table.key else {}
        internal_cols |= {_PART_COL: TEXT} | (
            {_DAY_COL: DATE, _MONTH_COL: DATE} if table.dated_by else {}
        )
        storage_schema = StructType([*table.schema, *columns(**internal_cols)])
        table_dir = f"{self.folder}/{table.name}"
        paths = [
            f"{table_dir}/{_PART_COL}={part.name}" for part in parts if part.n_rows
        ]
        if paths:
            rows = (
                self.spark.read.schema(storage_schema)
                .option("basePath", table_dir)
                .parquet(*paths)
            )
        else:
            rows = (
                self.spark.range(0)
                .selectExpr(*_build_cast_exprs(storage_schema, "NULL"))
                .where("false")
            )
        if isinstance(row_filter, DateRanges):
            row_filter = row_filter.month_starts().hold(_MONTH_COL) & row_filter.hold(
                _DAY_COL
            )
        return (rows if row_filter is None else rows.where(row_filter)).drop(
            _DAY_COL, _MONTH_COL
        )


class Commit(Snapshot):
    """A pending commit. Reads include the changes staged so far.

    Appends and upserts return the written rows, read back from their files. ``before`` is the
    snapshot prior to this commit. Different tables may be written from different threads.
    """

    def __init__(self, before: Snapshot):
        super().__init__(before.spark, before.folder, deepcopy(before._record))
        self.before = before

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._set_parts(table, [self._write(table, _conform_to_schema(table, rows))])

    def append(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without a key."""
        if table.key:
            raise ValueError(f"{table.name} has a key, so it takes upserts")
        return self._add(table, _conform_to_schema(table, rows)).to(table.schema)

    def upsert(
        self, table: StoredTable, rows: DataFrame, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and delete the rows in ``deleted``, matching on the table key."""
        if not table.key:
            raise ValueError(f"{table.name} has no key, so it takes appends")
        changes_df = _conform_to_schema(table, rows)
        if deleted is not None and self._parts(table):
            changes_df = changes_df.unionByName(
                _conform_to_schema(table, deleted, deleted=True)
            )
        return self._add(table, changes_df).where(~col(_DELETED_COL)).to(table.schema)

    def restate(self, table: StoredTable, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        row_struct = struct(*table.schema.names)
        before_df = old_df.select(*table.key, row_struct.alias("old"))
        after_df = _conform_to_schema(table, new_df).select(
            *table.key, row_struct.alias("new")
        )
        diff_df = null_safe_join(after_df, before_df, table.key, "full").where(
            "NOT old <=> new"
        )
        changes_df = diff_df.withColumn("row", coalesce("new", "old"))
        self._add(table, changes_df.select("row.*", isnull("new").alias(_DELETED_COL)))

    def _add(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        part = self._write(table, rows)
        self._set_parts(table, [*self._parts(table), part])
        if len(self._parts(table)) > MAX_PARTS:
            self._fold_small_parts(table)
        return self._scan(table, [part])

    def _fold_small_parts(self, table: StoredTable) -> None:
        """Compact recent parts to keep reads fast without rewriting the bulk of the table.

        Merges the newer half of the parts, extending backwards while the preceding part is no
        larger than all later parts combined.
        """
        parts = self._parts(table)
        start = len(parts) // 2
        while start and parts[start - 1].n_rows <= sum(
            part.n_rows for part in parts[start:]
        ):
            start -= 1
        rows = self._scan(table, parts[start:])
        if table.key:
            rows = _get_latest_records(table, rows).where(
                lit(start > 0) | ~col(_DELETED_COL)
            )
        compacted_part = self._write(table, rows.drop(_PART_COL).hint("rebalance"))
        self._set_parts(table, [*parts[:start], compacted_part])

    def _write(self, table: StoredTable, rows: DataFrame) -> _Part:
        last_sequence = max(
            (int(part.name.split("-")[0]) for part in self._parts(table)), default=0
        )
        part_name = f"{last_sequence + 1:010d}-{uuid4().hex}"
        partition_cols = list(table.partition_by)
        if table.dated_by:
            partition_cols.append(_MONTH_COL)
            date_cols = {
                _DAY_COL: truncate_to_day(table.dated_by),
                _MONTH_COL: truncate_to_month(table.dated_by),
            }
            rows = rows.withColumns(date_cols).sortWithinPartitions(
                *partition_cols, _DAY_COL
            )
        observation = Observation()
        rows = rows.observe(observation, count("*").alias("n_rows"))
        path = f"{self.folder}/{table.name}/{_PART_COL}={part_name}"
        rows.write.parquet(path, partitionBy=partition_cols)
        return _Part(part_name, observation.get["n_rows"])

    def _set_parts(self, table: StoredTable, parts: list[_Part]) -> None:
        self._record["tables"][table.name] = {
            "definition": {**asdict(table), "schema": table.schema.jsonValue()},
            "parts": [part for part in parts if part.n_rows],
        }


class Store(Snapshot):
    """A directory of tables, opened at its latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = Location(spark, folder) / "_commits"
        record = {"version": 0, "progress": {}, "tables": {}}
        if commit_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            record = json.loads((self._commits / max(commit_files)).read_text())
        super().__init__(spark, folder, record)

    @contextmanager
    def commit(self, **progress: Any) -> Iterator[Commit]:
        """Atomically commit the block's changes and ``progress``, unless the block raises."""
        commit = Commit(Snapshot(self.spark, self.folder, self._record))
        yield commit
        self._publish(commit._record, progress)

    def note(self, **progress: Any) -> None:
        """Record ``progress`` without changing any table."""
        self._publish(deepcopy(self._record), progress)

    def superseded_folders(self) -> list[str]:
        """List unreferenced part directories, which are safe to delete while no job is running."""
        unreferenced_dirs = []
        for name in self._record["tables"]:
            table_dir = Location(self.spark, self.folder) / name
            active_parts = {
                f"{_PART_COL}={part.name}" for part in self._parts(self.table(name))
            }
            unreferenced_dirs += [
                f"{table_dir}/{part}"
                for part in sorted(set(table_dir.names()) - active_parts)
            ]
        return unreferenced_dirs

    def _publish(self, record: dict[str, Any], progress: dict[str, Any]) -> None:
        record["version"] += 1
        record["progress"].update(progress)
        (self._commits / f"{record['version']:010d}.json").create_text(
            json.dumps(record)
        )
        self._record = record


def _conform_to_schema(
    table: StoredTable, rows: DataFrame, deleted: bool = False
) -> DataFrame:
    tombstone_exprs = [f"{deleted} AS {_DELETED_COL}"] if table.key else []
    return rows.selectExpr(*_build_cast_exprs(table.schema), *tombstone_exprs)


def _build_cast_exprs(schema: StructType, value: str | None = None) -> Iterator[str]:
    """Yield SQL expressions casting each column, or ``value`` if given, to the declared type."""
    for field in schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        yield f"CAST({value or quoted_name} AS {field.dataType.simpleString()}) AS {quoted_name}"


def _get_latest_records(table: StoredTable, changes_df: DataFrame) -> DataFrame:
    non_key_cols = [name for name in changes_df.columns if name not in table.key]
    latest_df = changes_df.groupBy(*table.key).agg(
        max_by(struct(*non_key_cols), _PART_COL).alias("latest")
    )
    return latest_df.select(*table.key, "latest.*")
