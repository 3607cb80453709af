"""Lazily loaded DataFrames for the bank's input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    json_object_keys,
    lit,
    unix_micros,
)
from pyspark.sql.types import StructField, StructType

from countinghouse import schema
from countinghouse.parameters import validate_choice
from countinghouse.schema import TEXT, TableSpec
from countinghouse.sources.filesystem import Location, read_parquet_column_names
from countinghouse.sources.formats import FILE_FORMATS, CORRUPT_RECORD_COL, build_reader

# Column metadata key on txn_id that marks the transactions as already deduplicated.
DEDUPLICATED_MARKER = "countinghouse.free_of_copies"


class MissingColumnError(ValueError):
    """Raised when a source is missing a column declared in its table schema."""


def table_path(folder: str, spec: TableSpec, file_format: str = "parquet") -> str:
    """Return a table's file or directory path in an extract directory, e.g. ``loans.parquet``."""
    return f"{str(folder).rstrip('/')}/{spec.name}.{file_format}"


class FileSource(NamedTuple):
    path: str | list[str]
    file_format: str


def find_extract(spark: SparkSession, folder: str, spec: TableSpec) -> FileSource:
    """Locate a table in an extract directory, using the first file format that exists."""
    for file_format in FILE_FORMATS:
        path = table_path(folder, spec, file_format)
        if Location(spark, path).exists():
            return FileSource(path, file_format)
    raise FileNotFoundError(f"{folder} has no {spec.name}.parquet, .csv or .json")


class Bank:
    """The input tables shared by all operators, each cast to its declared schema.

    ``sources`` is either a directory of extracts in any supported format (see :func:`table_path`)
    or a mapping from table names to DataFrames or to paths in ``file_format``. Tables are loaded
    on first access, so only those a job reads need to exist. Set ``free_of_copies`` if the ledger
    is known to have no duplicates, so that jobs can skip the deduplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: str | Mapping[str, str | DataFrame],
        file_format: str = "parquet",
        free_of_copies: bool = False,
    ):
        if isinstance(sources, Mapping):
            for name in sources:
                validate_choice(
                    "table", name, [spec.name for spec in schema.ALL_TABLES]
                )
        self.spark = spark
        self._sources = sources
        self._file_format = validate_choice("file format", file_format, FILE_FORMATS)
        self.free_of_copies = free_of_copies
        self._opened: dict[str, DataFrame] = {}

    @property
    def branches(self) -> DataFrame:
        return self.table(schema.BRANCHES)

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schema.ACCOUNTS)

    @property
    def loans(self) -> DataFrame:
        return self.table(schema.LOANS)

    @property
    def loan_payments(self) -> DataFrame:
        return self.table(schema.LOAN_PAYMENTS)

    @property
    def transactions(self) -> DataFrame:
        ledger_df = self.table(schema.TRANSACTIONS)
        if self.free_of_copies:
            ledger_df = ledger_df.withMetadata("txn_id", {DEDUPLICATED_MARKER: True})
        return ledger_df

    @property
    def feed(self) -> DataFrame:
        return self.table(schema.FEED)

    @property
    def account_changes(self) -> DataFrame:
        return self.table(schema.ACCOUNT_CHANGES)

    @property
    def fraud_reviews(self) -> DataFrame:
        return self.table(schema.FRAUD_REVIEWS)

    def table(self, spec: TableSpec) -> DataFrame:
        """Return only the table's declared columns, failing on a missing column or wrong type."""
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open(spec, self._source(spec)).drop(
                CORRUPT_RECORD_COL
            )
        return self._opened[spec.name]

    def inspected_table(self, spec: TableSpec) -> DataFrame:
        """Read the table in permissive mode for ingestion, tolerating malformed records.

        An extra column, ``unreadable_record``, holds the raw text of CSV and JSON records that do
        not match the declared types.
        """
        return self._open(spec, self._source(spec), mode="PERMISSIVE")

    def files(self, spec: TableSpec) -> DataFrame | None:
        """List the table's current files as ``path, n_bytes, modified``.

        Returns ``None`` if the source is a DataFrame.
        """
        source = self._source(spec)
        if isinstance(source, DataFrame):
            return None
        files_df = self.spark.read.load(
            source.path, "binaryFile", recursiveFileLookup=True
        )
        modified = unix_micros("modificationTime").alias("modified")
        return files_df.select("path", col("length").alias("n_bytes"), modified)

    def rows_in(self, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
        """Read the rows from a subset of the table's :meth:`files`."""
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return self._open(spec, self._source(spec)._replace(path=escaped_paths)).drop(
            CORRUPT_RECORD_COL
        )

    def with_checked_ledger(self, ledger_df: DataFrame) -> Bank:
        """Return a copy of this bank that uses an already deduplicated, column-pruned ledger."""
        bank = Bank(self.spark, self._sources, self._file_format, free_of_copies=True)
        bank._opened = self._opened | {schema.TRANSACTIONS.name: ledger_df}
        return bank

    def _open(
        self, spec: TableSpec, source: FileSource | DataFrame, mode: str = "FAILFAST"
    ) -> DataFrame:
        df = source if isinstance(source, DataFrame) else self._read(spec, source, mode)
        source_cols = {name.lower() for name in df.columns}
        if missing_cols := [name for name in spec.columns if name not in source_cols]:
            raise MissingColumnError(
                f"{spec.name} lacks the columns {', '.join(missing_cols)}"
            )
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in spec.schema
        ]
        corrupt_record_expr = (
            CORRUPT_RECORD_COL
            if CORRUPT_RECORD_COL in source_cols
            else f"string(NULL) AS {CORRUPT_RECORD_COL}"
        )
        return df.selectExpr(*cast_exprs, corrupt_record_expr)

    def _source(self, spec: TableSpec) -> FileSource | DataFrame:
        if not isinstance(self._sources, Mapping):
            return find_extract(self.spark, self._sources, spec)
        if spec.name not in self._sources:
            raise ValueError(f"no source was given for the table {spec.name}")
        source = self._sources[spec.name]
        return (
            source
            if isinstance(source, DataFrame)
            else FileSource(str(source), self._file_format)
        )

    def _read(self, spec: TableSpec, source: FileSource, mode: str) -> DataFrame:
        if source.file_format == "parquet" and mode == "FAILFAST":
            df = build_reader(self.spark, "parquet", spec.schema).load(source.path)
            return df.drop(
                *set(spec.columns) - set(map(str.lower, read_parquet_column_names(df)))
            )
        try:
            if source.file_format == "parquet":
                return build_reader(self.spark, "parquet").load(source.path)
            return self._read_text(spec, source, mode)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # Treat a directory with no files as an empty table.
            return build_reader(self.spark, source.file_format, spec.schema).load(
                source.path
            )

    def _read_text(self, spec: TableSpec, source: FileSource, mode: str) -> DataFrame:
        path, file_format = source
        if file_format == "csv":
            col_names = (
                build_reader(self.spark, "csv").load(path).columns or spec.columns
            )
        else:
            col_names = self._json_members(spec, path)
        declared_types = {field.name: field.dataType for field in spec.schema}
        fields = [
            StructField(name, declared_types.get(name, TEXT))
            for name in [*col_names, CORRUPT_RECORD_COL]
        ]
        return build_reader(self.spark, file_format, StructType(fields)).load(
            path, mode=mode, columnNameOfCorruptRecord=CORRUPT_RECORD_COL
        )

    def _json_members(self, spec: TableSpec, path: str | list[str]) -> list[str]:
        """Return the declared columns present in any JSON record, stopping once all are found."""
        keys_df = self.spark.read.text(path).select(
            json_object_keys("value").alias("members")
        )
        if keys_df.isEmpty():
            return spec.columns
        missing_cols = set(spec.columns)
        while missing_cols:
            record = keys_df.where(
                arrays_overlap("members", lit(sorted(missing_cols)))
            ).first()
            if record is None:
                break
            missing_cols -= set(record.members)
        return [name for name in spec.columns if name not in missing_cols]
