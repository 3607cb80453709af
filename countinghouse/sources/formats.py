"""Reader and writer options for lossless round trips through Parquet, CSV and JSON."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from countinghouse.parameters import validate_choice
from countinghouse.schema import TEXT

FILE_FORMATS = ("parquet", "csv", "json")
# Holds the raw text of records that do not match the declared types.
CORRUPT_RECORD_COL = "unreadable_record"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ROWS_PER_FILE = 2_000_000

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        # Multiline CSV files are not splittable, so keep each file small enough for one task.
        "maxRecordsPerFile": _ROWS_PER_FILE,
    },
    "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIMESTAMP_FORMAT},
}

_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip files are not splittable either.
    "maxRecordsPerFile": _ROWS_PER_FILE,
}

_READ_OPTIONS = {
    "parquet": {},
    # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes
    # them only when nullValue is non-empty, so use a sentinel that appears in no file.
    "csv": {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}


def read_options(
    file_format: str, schema: StructType | None = None
) -> dict[str, object]:
    """Return the reader options for ``file_format``.

    Only string columns can contain line breaks, so CSV schemas without any are read with
    ``multiLine`` disabled, which keeps the files splittable.
    """
    options = dict(
        _READ_OPTIONS[validate_choice("file format", file_format, FILE_FORMATS)]
    )
    if file_format == "csv":
        options["multiLine"] = schema is None or any(
            field.dataType == TEXT and field.name != CORRUPT_RECORD_COL
            for field in schema
        )
    return options


def build_reader(
    spark: SparkSession, file_format: str, schema: StructType | None = None
) -> DataFrameReader:
    reader = spark.read.options(**read_options(file_format, schema)).format(file_format)
    return reader if schema is None else reader.schema(schema)


def build_writer(
    df: DataFrame, file_format: str, gzip_text: bool = False
) -> DataFrameWriter:
    options = _WRITE_OPTIONS[validate_choice("file format", file_format, FILE_FORMATS)]
    if gzip_text and file_format != "parquet":
        options = options | _GZIP_OPTIONS
    return df.write.options(**options).format(file_format)
