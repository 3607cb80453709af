"""Read and write standalone tables as directories of plain files that any tool can read.

All non-data entries start with an underscore, so Spark, Hive, Trino and Arrow ignore them. These
include the metadata file that marks the table as complete and the table's superseded versions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countinghouse.parameters import validate_choice
from countinghouse.sources.filesystem import Location
from countinghouse.sources.formats import build_reader, build_writer

METADATA_FILE = "_table"
SUPERSEDED = "_superseded"
_STAGING_PREFIX = "_draft-"
_COMPLETION_MARKERS = (METADATA_FILE, "_SUCCESS")
_TABLE_ENTRY_PATTERN = r"[_.]|part-|.+="


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "error",
    gzip_text: bool = False,
) -> DataFrame:
    """Write ``rows`` as Parquet, CSV or JSON and return the resulting table, read from storage.

    ``mode`` sets the behavior when ``path`` is not empty: ``error``, ``overwrite`` or ``append``.
    Appending requires a table written by this function with the same schema, partitioning and
    format. Overwriting deletes nothing: once the new data is fully written, the old files are
    moved to ``SUPERSEDED``. A directory that contains non-table files is never modified.

    ``gzip_text`` compresses CSV and JSON files; Parquet has its own compression. Readers detect
    gzip by file extension, so a table may mix compressed and uncompressed files.
    """
    validate_choice("mode", mode, ("error", "overwrite", "append"))
    target_dir = Location(rows.sparkSession, path)
    metadata = {
        "schema": rows.schema.toNullable().jsonValue(),
        "file_format": file_format,
        "partition_by": list(partition_by),
    }
    writer = (
        build_writer(rows, file_format, gzip_text)
        .partitionBy(*partition_by)
        .mode("append")
    )

    def create_table(table_dir: Location) -> None:
        writer.save(str(table_dir))
        (table_dir / METADATA_FILE).create_text(json.dumps(metadata))

    if not target_dir.names():
        create_table(target_dir)
    elif mode == "error" or target_dir.is_file():
        raise FileExistsError(
            f"{path} is in use; a folder takes mode='overwrite' or mode='append'"
        )
    elif not all(re.match(_TABLE_ENTRY_PATTERN, name) for name in target_dir.names()):
        raise FileExistsError(f"{path} holds other things than a table")
    elif mode == "overwrite":
        staging_dir = target_dir / f"{_STAGING_PREFIX}{uuid4().hex}"
        create_table(staging_dir)
        _promote_staged_table(staging_dir, target_dir)
    elif (target_dir / METADATA_FILE).exists() and _normalize_metadata(
        _read_metadata(target_dir)
    ) == _normalize_metadata(metadata):
        writer.save(str(target_dir))
    else:
        raise ValueError(
            f"{path} holds no finished table with these columns, folders and format"
        )
    return read_table(rows.sparkSession, path)


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` as Parquet and return the stored table."""
    return write_table(rows, path, partition_by=partition_by, mode="overwrite")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current table at ``path`` using the schema it was written with."""
    metadata = _read_metadata(Location(spark, path))
    schema = StructType.fromJson(metadata["schema"])
    return (
        build_reader(spark, metadata["file_format"], schema).load(str(path)).to(schema)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written table."""
    return (Location(spark, path) / METADATA_FILE).exists()


def _read_metadata(table_dir: Location) -> dict:
    if not (table_dir / METADATA_FILE).exists():
        raise FileNotFoundError(f"{table_dir} holds no finished table")
    return json.loads((table_dir / METADATA_FILE).read_text())


def _normalize_metadata(metadata: dict) -> dict:
    return {
        **metadata,
        "schema": StructType.fromJson(metadata["schema"]).simpleString(),
    }


def _promote_staged_table(staging_dir: Location, target_dir: Location) -> None:
    """Archive the current table files and move the staged files into place.

    Completion markers are moved out first and moved in last, so a partial swap never looks
    complete.
    """
    archive_dir = target_dir / SUPERSEDED / uuid4().hex
    for name in sorted(
        target_dir.names(), key=lambda name: name not in _COMPLETION_MARKERS
    ):
        if not name.startswith((SUPERSEDED, _STAGING_PREFIX)):
            (target_dir / name).move_into(archive_dir)
    for name in sorted(
        staging_dir.names(), key=lambda name: name in _COMPLETION_MARKERS
    ):
        (staging_dir / name).move_into(target_dir)
    staging_dir.move_into(archive_dir)
