"""Tests for table storage, file formats and scratch space."""

import gzip
import re
from datetime import date, datetime, timedelta
from random import Random
from types import SimpleNamespace

import pytest

from countinghouse import Store, read_table, write_table
from countinghouse.operators.database import queries
from countinghouse.operators.database.export import export_ledger
from countinghouse.schema import DATE, ID, TEXT, TIMESTAMP_NTZ, columns
from countinghouse.sources import store as store_module
from countinghouse.sources.days import MAX_DATE_RANGES, DateRanges
from countinghouse.sources.scratch import save, shared_folder
from countinghouse.sources.store import StoredTable
from countinghouse.sources.tables import SUPERSEDED
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    stop_before_commit,
    txn,
    write_tables,
)

KEYED_TABLE = StoredTable("keyed", columns(k=TEXT, v=ID), key=("k",))
DATE_PARTITIONED_TABLE = StoredTable("dated", columns(day=DATE), dated_by="day")

# Synthetic strings that exercise edge cases in the CSV and JSON writers.
MEMO_EDGE_CASES = [
    None,
    "",
    " ",
    "  padded\t",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#note",
]
MEMO_EDGE_CASES += [
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    "\n",
    "end\r",
    " ",
    "😀",
    "﻿",
    "x" * 30_000,
]


def test_exports_round_trip_losslessly(bank_of, tmp_path):
    transactions = [
        txn(i, at(days=9 * i, microseconds=i), memo=memo)
        for i, memo in enumerate(MEMO_EDGE_CASES)
    ]
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    transactions += [
        txn(99, dst_gap_ts, "-9999999999999999.99", kind="", status=" posted")
    ] * 2
    bank = bank_of(bank_transactions=transactions)
    for file_format, exported_df in export_ledger(bank, tmp_path).items():
        assert collect_sorted_rows(exported_df.drop("month")) == collect_sorted_rows(
            bank.transactions
        ), file_format
        assert list(tmp_path.glob(f"{file_format}/**/month=2024-02-01/*.{file_format}"))


def test_export_job_compresses_text_formats_losslessly(spark, tmp_path):
    transactions = [
        txn(i, at(days=i % 40, microseconds=i), memo=m)
        for i, m in enumerate(MEMO_EDGE_CASES * 10)
    ]
    input_dir = write_tables(tmp_path / "bank", bank_transactions=transactions * 2)
    output_dir = tmp_path / "out"
    assert_matches_sql(
        queries.export_ledger(spark, input_dir, output_dir), input_dir, "export_ledger"
    )
    expected = collect_sorted_rows(
        spark.read.parquet(f"{input_dir}/bank_transactions.parquet")
    )
    for file_format in ("csv", "json"):
        files = list(output_dir.glob(f"{file_format}/month=*/part-*"))
        assert {"".join(path.suffixes[-2:]) for path in files} == {f".{file_format}.gz"}
        for compressed in (path.read_bytes() for path in files):
            assert len(gzip.decompress(compressed)) > 3 * len(compressed)
        assert (
            collect_sorted_rows(
                read_table(spark, output_dir / file_format).drop("month")
            )
            == expected
        )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_appends_gzipped_files_to_uncompressed_table(spark, tmp_path, file_format):
    write_table(spark.range(2), tmp_path, file_format)
    appended_df = write_table(
        spark.range(2, 4), tmp_path, file_format, mode="append", gzip_text=True
    )
    assert collect_sorted_rows(appended_df) == [(0,), (1,), (2,), (3,)]


def test_writing_to_existing_table_requires_save_mode(spark, tmp_path):
    write_table(spark.range(2), tmp_path, "csv")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), tmp_path, "csv")
    with pytest.raises(ValueError):
        write_table(spark.range(2), tmp_path, "json", mode="append")
    appended_df = write_table(spark.range(1), tmp_path, "csv", mode="append")
    assert collect_sorted_rows(appended_df) == [(0,), (0,), (1,)]
    write_table(spark.range(5, 6), tmp_path, "json", mode="overwrite")
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [(5,)]


def test_interrupted_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(1), tmp_path)
    with stop_before_commit():
        write_table(spark.range(9), tmp_path, mode="overwrite")
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [(0,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0,)]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_native_spark_readers_see_only_current_rows(spark, tmp_path, file_format):
    def write_and_read_ids(start_id, mode):
        df = spark.range(start_id, start_id + 2).selectExpr("id", "id % 3 AS part")
        write_table(df, tmp_path, file_format, ["part"], mode)
        loaded_df = spark.read.load(
            str(tmp_path), file_format, header=True, inferSchema=True
        )
        assert loaded_df.columns == ["id", "part"]
        return [row[0] for row in collect_sorted_rows(loaded_df)]

    assert write_and_read_ids(0, "error") == [0, 1]
    assert write_and_read_ids(10, "overwrite") == [10, 11]
    assert write_and_read_ids(20, "append") == [10, 11, 20, 21]
    assert len(list(tmp_path.glob(f"{SUPERSEDED}/*/part=*/*.{file_format}"))) == 2


def test_overwrite_can_read_from_target_table(spark, tmp_path):
    doubled_df = write_table(spark.range(3), tmp_path).selectExpr("2 * id AS id")
    assert collect_sorted_rows(write_table(doubled_df, tmp_path, mode="overwrite")) == [
        (0,),
        (2,),
        (4,),
    ]


def test_append_rejects_externally_written_directory(spark, tmp_path):
    spark.range(7).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="no finished table"):
        write_table(spark.range(2), tmp_path / "theirs", mode="append")


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").touch()
    with pytest.raises(FileExistsError, match="other things"):
        write_table(spark.range(2), tmp_path, mode="overwrite")
    assert [path.name for path in tmp_path.iterdir()] == ["letter.txt"]


def test_interrupted_commit_preserves_existing_table(spark, tmp_path):
    table = StoredTable("numbers", columns(id=ID))
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace(table, spark.range(1))
    with stop_before_commit(), store.commit() as commit:
        commit.replace(table, spark.range(9))
    assert collect_sorted_rows(Store(spark, tmp_path).read(table)) == [(0,)]
    (orphaned_dir,) = Store(spark, tmp_path).superseded_folders()
    assert spark.read.parquet(orphaned_dir).count() == 9


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng = Random(0)
    expected = {}
    store = Store(spark, tmp_path)
    keys = [None, *"abcdefghijklmnop"]
    for step in range(9):
        delete_key, *upsert_keys = rng.sample(keys, 4 if step else len(keys))
        updates_df = spark.createDataFrame(
            [(k, step) for k in upsert_keys], KEYED_TABLE.schema
        ).coalesce(1)
        with store.commit() as commit:
            commit.upsert(
                KEYED_TABLE,
                updates_df,
                spark.createDataFrame([(delete_key, 0)], KEYED_TABLE.schema).coalesce(
                    1
                ),
            )
        expected.update(dict.fromkeys(upsert_keys, step))
        expected.pop(delete_key, None)
        assert dict(store.read(KEYED_TABLE).collect()) == expected
    assert (
        len({path.rsplit("/", 1)[0] for path in store.read(KEYED_TABLE).inputFiles()})
        <= 3
    )


def test_reads_partitioned_table_by_date_range(spark, tmp_path):
    rows = [
        (date(2024, 1, 31),),
        (date(2024, 2, 1),),
        (date(2024, 2, 2),),
        (date(2024, 5, 1),),
    ]
    store = Store(spark, tmp_path)
    with store.commit(reached=7) as commit:
        commit.append(
            DATE_PARTITIONED_TABLE,
            spark.createDataFrame(rows, DATE_PARTITIONED_TABLE.schema),
        )
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.progress == {"reached": 7}
    date_ranges = DateRanges.between(date(2024, 1, 31), date(2024, 2, 1))
    assert collect_sorted_rows(reopened_store.read("dated", date_ranges)) == rows[:2]
    date_ranges = DateRanges.covering([date(2024, 5, 1), date(2024, 1, 31)])
    assert collect_sorted_rows(reopened_store.read("dated", date_ranges)) == [
        rows[0],
        rows[3],
    ]
    assert reopened_store.read("dated", DateRanges.covering([])).isEmpty()


def test_sparse_dates_are_covered_within_max_date_ranges():
    sparse_dates = [
        date.min,
        date.max,
        *(date(2000, 1, 1) + timedelta(n * n) for n in range(99)),
    ]
    date_ranges = DateRanges.covering(sparse_dates).widened(
        before=timedelta(hours=1), after=timedelta(hours=25)
    )
    assert len(date_ranges.stretches) == MAX_DATE_RANGES and all(
        day in date_ranges for day in sparse_dates
    )
    assert [
        n for n in range(-5, 5) if sparse_dates[-1] + timedelta(n) in date_ranges
    ] == [-1, 0, 1, 2]


def test_date_range_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, setting, capsys
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    table = StoredTable("timed", columns(ts=TIMESTAMP_NTZ), dated_by="ts")
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.append(table, spark.createDataFrame([(at(),)], table.schema))
    store.read(table, DateRanges.between(date(2024, 1, 5), date(2024, 1, 6))).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: [^]]*in_month#\d+ >= 2024-01-01", plan)
    assert "GreaterThanOrEqual(in_day,2024-01-05)" in plan


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.note(by="one")
    with pytest.raises(FileExistsError):
        second_writer.note(by="other")
    assert Store(spark, tmp_path).progress == {"by": "one"}


def test_scratch_tables_are_written_to_shared_directory(spark):
    scratch_table = save(spark.range(3))
    assert scratch_table.n_rows == 3
    assert str(scratch_table.folder).startswith(shared_folder(spark))
    scratch_table.discard()
    assert scratch_table.folder.names() == []


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
