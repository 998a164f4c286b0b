from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stampbook.feeds import RECEIPTS
from stampbook.session import run_concurrently, scoped_conf
from stampbook.storage import files, scratch
from stampbook.storage.bulk_files import NULL_MARKER, read_bulk_files, write_bulk_files
from stampbook.storage.keyed_table import KeyedTable, id_range_partition
from stampbook.storage.staging import RowCountMismatchError
from stampbook.storage.warehouse import FolderWarehouse
from tests.support import (
    collect_multiset,
    november_date,
    create_df,
    make_receipt_row,
    receipts,
)

HISTORY = [
    make_receipt_row("1", on=november_date(10)),
    make_receipt_row("2", on=november_date(11)),
    make_receipt_row("2", on=november_date(11)),
]


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def inject_task_failure(df):
    return df.filter(
        F.raise_error(F.concat(F.lit("stopped "), F.col(df.columns[0]))).isNull()
    )


def test_replace_overwrites_only_target_partition(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    other_partition_files = list_parquet_files(
        staging.folder(RECEIPTS, november_date(10))
    )
    for _ in range(2):
        staging.replace(RECEIPTS, receipts(make_receipt_row("3")), november_date(11))
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(
        [HISTORY[0], make_receipt_row("3", on=november_date(11))]
    )
    assert (
        list_parquet_files(staging.folder(RECEIPTS, november_date(10)))
        == other_partition_files
    )


def test_replace_with_empty_batch_clears_partition(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    staging.replace(RECEIPTS, receipts(), november_date(11))
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(HISTORY[:1])
    assert staging.is_delivered(RECEIPTS, november_date(11))
    assert (
        staging.read(RECEIPTS, november_date(11)).isEmpty()
        and staging.read(RECEIPTS, november_date(12)).isEmpty()
    )


def test_backfill_preserves_partitions_absent_from_input(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    staging.backfill(RECEIPTS, receipts(make_receipt_row("4", on=november_date(10))))
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(
        [make_receipt_row("4", on=november_date(10)), *HISTORY[1:]]
    )


def test_append_is_idempotent_per_batch_name(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    for name in ("first", "second", "second"):
        staging.append(
            RECEIPTS, receipts(make_receipt_row(name)), november_date(11), name
        )
    appended_rows = [
        make_receipt_row("first", on=november_date(11)),
        make_receipt_row("second", on=november_date(11)),
    ]
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(
        HISTORY + appended_rows
    )


def test_new_source_column_is_null_in_earlier_partitions(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    staging.replace(
        RECEIPTS,
        receipts(make_receipt_row("3")).withColumn("store", F.lit("S1")),
        november_date(12),
    )
    assert collect_multiset(staging.read(RECEIPTS), "store") == {("S1",): 1, (None,): 3}


def test_failed_replace_leaves_other_partitions_readable(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    with pytest.raises(Exception, match="stopped"):
        staging.replace(
            RECEIPTS,
            inject_task_failure(staging.read(RECEIPTS, november_date(10))),
            november_date(12),
        )
    assert not staging.is_delivered(RECEIPTS, november_date(12))
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(HISTORY)


def test_failed_replace_preserves_existing_partition_rows(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    with pytest.raises(Exception, match="stopped"):
        staging.replace(
            RECEIPTS,
            inject_task_failure(staging.read(RECEIPTS, november_date(10))),
            november_date(11),
        )
    assert staging.is_delivered(RECEIPTS, november_date(11))
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(HISTORY)


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    warehouse = FolderWarehouse(spark, tmp_path)
    warehouse.overwrite("T", receipts(*HISTORY))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite("T", inject_task_failure(warehouse.read("T")))
    assert (
        collect_multiset(warehouse.read("T"))
        == collect_multiset(spark.read.parquet(f"{tmp_path}/T"))
        == collect_multiset(HISTORY)
    )


@pytest.mark.parametrize("step", ["clear_table", "_move"])
def test_overwrite_interrupted_during_swap_leaves_table_complete(
    spark, tmp_path, monkeypatch, step
):
    warehouse = FolderWarehouse(spark, tmp_path)
    original_step = getattr(files, step)
    warehouse.overwrite("T", spark.range(3))

    def interrupt_after_step(spark, path, *args):
        original_step(spark, path, *args)
        if not path.endswith("_SUCCESS"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, step, interrupt_after_step)
        warehouse.overwrite("T", spark.range(100, numPartitions=4))
    assert collect_multiset(warehouse.read("T")) == collect_multiset(zip(range(100)))
    warehouse.overwrite("T", spark.range(5))
    assert collect_multiset(warehouse.read("T")) == collect_multiset(zip(range(5)))
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/T")) == collect_multiset(
        zip(range(5))
    )


def test_reading_unstaged_feed_raises(staging):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        staging.read(RECEIPTS)


def test_rewrite_with_row_count_mismatch_preserves_existing_files(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    original_files = list_parquet_files(staging.root)
    with pytest.raises(RowCountMismatchError):
        staging.rewrite(
            RECEIPTS, staging.read(RECEIPTS).distinct(), {november_date(11): 2}
        )
    assert list_parquet_files(staging.root) == original_files


def test_rewrite_can_clear_partition(staging):
    staging.backfill(RECEIPTS, receipts(*HISTORY))
    staging.rewrite(
        RECEIPTS, staging.read(RECEIPTS, november_date(11)), {november_date(10): 0}
    )
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(HISTORY[1:])


def test_interrupted_rewrite_preserves_data_and_completes_on_next_write(spark, staging):
    def clear_partition_and_interrupt(df):
        receipts().drop("ins_dt").write.mode("overwrite").parquet(
            staging.folder(RECEIPTS, november_date(11))
        )
        raise KeyboardInterrupt

    staging.backfill(RECEIPTS, receipts(*HISTORY))
    with pytest.raises(KeyboardInterrupt):
        staging.rewrite(
            RECEIPTS,
            staging.read(RECEIPTS),
            {november_date(11): 2},
            clear_partition_and_interrupt,
        )
    assert collect_multiset(staging.read(RECEIPTS)) == collect_multiset(HISTORY)

    staging.replace(RECEIPTS, receipts(make_receipt_row("5")), november_date(13))
    assert collect_multiset(
        spark.read.parquet(staging.folder(RECEIPTS))
    ) == collect_multiset([*HISTORY, make_receipt_row("5")])


@pytest.mark.parametrize("in_parts", [False, True])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, in_parts
):
    partition_expr = F.coalesce(F.ascii("key") % 2, F.lit(0)) if in_parts else None
    table = KeyedTable(
        spark,
        tmp_path,
        "key string, value int",
        ["key"],
        max_changes=2,
        part=partition_expr,
    )
    expected = {}
    for step, keys in enumerate(["ab", "bc", "a", "", "cd", "ba", "d"]):
        changes = [
            (key, step, (step + index) % 3 == 2)
            for index, key in enumerate([*keys, None])
        ]
        table.upsert(
            create_df("key string, value int, gone boolean", changes), deleted="gone"
        )
        for key, value, is_deleted in changes:
            expected[key] = None if is_deleted else value
        active_rows = [row for row in expected.items() if row[1] is not None]
        assert collect_multiset(table.read()) == collect_multiset(active_rows)
        matched_df = table.read(matching=create_df("key string", zip("bbc")))
        assert collect_multiset(matched_df) == collect_multiset(
            row for row in active_rows if row[0] in ("b", "c")
        )
    assert table.version() == 6
    assert len(list((tmp_path / "rows/part=0").iterdir())) == 4


def test_keyed_table_skips_unaffected_partitions_on_read_and_write(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, "id long", ["id"], max_changes=1, part=id_range_partition("id")
    )
    table.replace(create_df("id long", [(1,), (2**24,), (2**25,)]))
    unaffected_files = list_parquet_files(f"{tmp_path}/rows/part=1")
    for row_id in (2, 3):
        table.upsert(batch_df := create_df("id long", [(row_id,), (2**25 + row_id,)]))
    pruned_df = table.read(parts=table.parts_of(batch_df))
    assert pruned_df.count() == 6 and not any(
        "part=1" in path for path in pruned_df.inputFiles()
    )
    assert (
        table.read().count() == 7
        and list_parquet_files(f"{tmp_path}/rows/part=1") == unaffected_files
    )


def test_keyed_table_ignores_replayed_version_and_failed_writes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key string, value int", ["key"])
    table.upsert(create_df(table.schema, [("a", 1)]), version=4)
    table.upsert(create_df(table.schema, [("a", 2)]), version=4)
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(inject_task_failure(table.read()))
    assert (table.version(), collect_multiset(table.read())) == (
        4,
        collect_multiset([("a", 1)]),
    )


def test_bulk_files_round_trip_all_values_except_null_marker(spark, tmp_path):
    texts = [None, "", " a ", "a|b", '"', '""', 'a"b', "\\", '\\"']
    texts += ["x\ny", "x\r\ny", "\r", "#", "é😀"]
    schema = "first string, amount decimal(12,2), at timestamp_ntz, last string"
    rows = [
        (text, Decimal("-0.10"), datetime(2020, 3, 8, 2, 30, 0, 1), text)
        for text in texts
    ]
    null_row = (None, None, None, None)
    input_df = create_df(
        schema, [*rows, null_row, (NULL_MARKER, None, None, NULL_MARKER)]
    )
    write_bulk_files(input_df, str(tmp_path / "out"), rows_per_file=3)
    assert collect_multiset(
        read_bulk_files(spark, str(tmp_path / "out"), schema)
    ) == collect_multiset([*rows, null_row, null_row])


def test_bulk_files_do_not_overwrite_existing_folder(tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_bulk_files(receipts(), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "_journal"])
def test_writes_reject_unsafe_folder_names(spark, staging, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        staging.replace(name, receipts(), november_date(1))
    with pytest.raises(ValueError, match="cannot name a folder"):
        FolderWarehouse(spark, staging.root).overwrite(name, receipts())


def test_cleanup_removes_only_temp_folders_created_in_scope(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))
    outer = scratch.create_temp_folder(spark, "outer")
    with scratch.removing_work_folders():
        inner = scratch.create_temp_folder(spark, "inner")
    assert inner.startswith(scratch.get_shared_root(spark))
    assert files.exists(spark, outer) and not files.exists(spark, inner)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_conf_restores_original_settings(spark):
    original_conf = spark.conf.getAll
    with scoped_conf(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.ansi.enabled": False}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
