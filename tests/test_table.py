from __future__ import annotations

import shutil
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from tallyhouse.sources.constants import create_literal_df
from tallyhouse.storage import (
    DuplicateKey,
    Run,
    Scratch,
    TableSpec,
    Warehouse,
    materialize,
)
from tests.samples import day, count_rows_in_files, collect_sorted

SPEC = TableSpec(
    "layer", "things", "Things by day.", "day", column_notes={"id": "The thing."}
)


@pytest.fixture
def things(spark):
    def build_df(*rows):
        parsed_rows = [(key, day(date), value) for key, date, value in rows]
        return create_literal_df(spark, parsed_rows, "id int, day date, value int")

    return build_df


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table(SPEC).exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table(SPEC).read()


def test_empty_table_preserves_schema_and_comments(warehouse, things):
    table = warehouse.table(SPEC)
    table.overwrite(things())
    assert table.read().isEmpty() and table.greatest_date() is None
    assert table.description() == "Things by day."
    assert table.read().schema["id"].metadata == {"comment": "The thing."}


def test_reader_keeps_snapshot_after_self_overwrite(warehouse, things):
    table = warehouse.table(SPEC)
    table.overwrite(things((1, "2024-01-01", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", col("value") + 1))
    assert (
        collect_sorted(snapshot_df, "value"),
        collect_sorted(table.read(), "value"),
    ) == ([(1,)], [(2,)])


def test_failed_write_leaves_table_unchanged(warehouse, things):
    table = warehouse.table(SPEC)
    table.append(things((1, "2024-01-01", 1)))
    with pytest.raises(PySparkException):
        table.append(
            things((2, None, 1), (3, None, 0))
            .repartition(2)
            .withColumn("value", 1 / col("value"))
        )
    assert table.version() == 1 and collect_sorted(table.read(), "id") == [(1,)]


def test_runs_are_idempotent_and_support_time_travel(warehouse, things):
    table = warehouse.table(SPEC)
    for step in (-1, 0, 0, -1, 1):
        table.append(things((step, None, 0)), Run("load", step))
    assert collect_sorted(table.read(), "id") == [(-1,), (0,), (1,)]
    assert collect_sorted(table.read_before(Run("load", 0)), "id") == [(-1,)]
    assert collect_sorted(table.read_after(Run("load", 0)), "id") == [(-1,), (0,)]
    assert table.read_before(Run("load", -1)) is None


@pytest.mark.parametrize("by_month", [False, True])
def test_read_since_date_prunes_older_files(warehouse, things, by_month):
    table = warehouse.table(replace(SPEC, by_month=by_month))
    table.append(things((1, "2024-01-31", 0), (2, None, 0)))
    older_files = set(table.read().inputFiles())
    table.append(things((3, "2024-02-01", 0), (4, "2024-02-20", 0)))
    recent_df = table.read(since=day("2024-02-02"))
    assert collect_sorted(recent_df, "id") == [(4,)] and not older_files & set(
        recent_df.inputFiles()
    )
    assert table.greatest_date() == day("2024-02-20")


@pytest.mark.parametrize(
    ("nulls_match", "null_rows"), [(True, [(None, 2)]), (False, [(None, 1), (None, 2)])]
)
def test_merge_updates_and_inserts(warehouse, things, nulls_match, null_rows):
    table = warehouse.table(SPEC)
    table.merge(
        things((1, None, 1), (2, None, 1), (None, None, 1)),
        ["id"],
        nulls_match=nulls_match,
    )
    table.merge(
        things((2, None, 2), (3, None, 2), (None, None, 2)),
        ["id"],
        nulls_match=nulls_match,
    )
    assert collect_sorted(table.read(), "id", "value") == [
        (1, 1),
        (2, 2),
        (3, 2),
        *null_rows,
    ]


def test_merge_rejects_duplicate_source_keys(warehouse, things):
    table = warehouse.table(SPEC)
    table.overwrite(things((1, "2024-01-01", 1)))
    with pytest.raises(DuplicateKey):
        table.merge(things((1, "2024-01-01", 2), (1, "2024-01-01", 3)), ["id", "day"])
    assert collect_sorted(table.read(), "value") == [(1,)]


def test_upsert_on_date_key_does_not_rewrite_other_partitions(warehouse, things):
    table = warehouse.table(replace(SPEC, by_month=True))
    table.overwrite(
        things(
            (1, "2024-01-05", 1),
            (1, "2024-02-05", 1),
            (1, "2024-02-05", 2),
            (2, "2024-02-05", 1),
        )
    )
    january_files = {path for path in table.read().inputFiles() if "2024-01" in path}
    table.upsert(things((1, "2024-02-05", 9), (1, None, 9)), ["id", "day"])
    assert collect_sorted(table.read(), "id", "value") == [
        (1, 1),
        (1, 9),
        (1, 9),
        (2, 1),
    ]
    assert january_files and january_files <= set(table.read().inputFiles())


def test_merge_skips_rewrite_for_later_dates_and_still_matches_null_dates(
    warehouse, things
):
    table = warehouse.table(SPEC)
    table.overwrite(things((1, "2024-01-05", 1), (1, None, 1)))
    existing_files = set(table.read().inputFiles())
    table.merge(things((1, "2024-01-06", 2)), ["id", "day"])
    assert existing_files < set(table.read().inputFiles())
    table.merge(things((1, None, 3)), ["id", "day"])
    assert collect_sorted(table.read(), "day", "value") == [
        (day("2024-01-05"), 1),
        (day("2024-01-06"), 2),
        (None, 3),
    ]


def test_deleted_rows_are_excluded_from_date_bounds_and_warehouse_copy(
    spark, warehouse, things, tmp_path
):
    table = warehouse.table(replace(SPEC, by_month=True))
    table.overwrite(things((1, "2024-01-05", 0), (2, "2024-02-25", 0), (3, None, 0)))
    table.exchange(
        table.read_addressed().filter("id = 2"),
        things((4, "2024-02-03", 0), (5, None, 0)),
    )
    table_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.path, tmp_path / "copy"))
    ).table(table.spec)
    assert (
        collect_sorted(table.read(), "id")
        == collect_sorted(table_copy.read(), "id")
        == [(1,), (3,), (4,), (5,)]
    )
    assert (table.least_date(), table.greatest_date()) == (
        day("2024-01-05"),
        day("2024-02-03"),
    )
    assert table.unused_folders(versions_to_keep=1) == []


def test_deleted_rows_are_purged_once_they_are_the_majority(warehouse, things):
    table = warehouse.table(SPEC)
    physical_row_counts = []
    table.overwrite(things(*((key, None, 0) for key in range(200))))
    for value in (1, 2, 3):
        table.upsert(things(*((key, None, value) for key in range(80))), ["id"])
        physical_row_counts.append(
            count_rows_in_files(table.read().inputFiles(), "value")
        )
    assert physical_row_counts == [200 + 80, 120 + 80, 200 + 80]
    assert collect_sorted(table.read().groupBy("value").count()) == [(0, 120), (3, 80)]


def test_restate_replaces_or_deletes_entire_groups(spark, warehouse, things):
    table = warehouse.table(SPEC)
    table.overwrite(
        things((1, None, 1), (1, None, 2), (2, None, 3), (3, None, 4), (None, None, 5))
    )
    table.restate(
        create_literal_df(spark, [(1,), (2,), (None,)], "id int"),
        things((1, None, 6), (None, None, 7)),
    )
    assert collect_sorted(table.read(), "id", "value") == [(1, 6), (3, 4), (None, 7)]


def test_compaction_preserves_rows_and_runs_and_leaves_small_files_unreferenced(
    warehouse, things
):
    for step in range(3):
        warehouse.table(SPEC).append(things((step, "2024-01-05", 0)), Run("load", step))
    (table,) = warehouse.stored_tables()
    table.compact()
    assert len(table.read().inputFiles()) == 1 and collect_sorted(
        table.read(), "id"
    ) == [(0,), (1,), (2,)]
    assert table.has_applied(Run("load", 2)) and table.greatest_date() == day(
        "2024-01-05"
    )
    assert (
        table.unused_folders() == []
        and len(table.unused_folders(versions_to_keep=1)) == 3
    )


def test_append_ignores_new_columns_unless_schema_is_synced(warehouse, things):
    table = warehouse.table(SPEC)
    table.append(things((1, None, 1)))
    table.append(things((2, None, 2)).withColumn("extra", lit("x")))
    assert table.read().columns == ["id", "day", "value"]
    table.append(
        things((3, None, 3)).drop("value").withColumn("extra", lit("y")),
        sync_schema=True,
    )
    assert collect_sorted(table.read()) == [
        (1, None, None),
        (2, None, None),
        (3, None, "y"),
    ]


def test_schema_sync_nulls_old_values_of_re_added_column_and_casts_changed_types(
    warehouse, things
):
    table = warehouse.table(SPEC)
    table.append(things((1, None, 1)))
    table.append(things((2, None, 2)).drop("value"), sync_schema=True)
    table.append(things((3, None, 3)), sync_schema=True)
    table.append(
        things((4, None, 4)).withColumn("id", col("id").cast("string")),
        sync_schema=True,
    )
    assert collect_sorted(table.read(), "id", "value") == [
        ("1", None),
        ("2", None),
        ("3", 3),
        ("4", 4),
    ]


def test_second_concurrent_commit_fails(spark, warehouse, things):
    def commit_conflicting_write(spec):
        warehouse.table(spec).append(things((1, None, 0)))

    with pytest.raises(FileExistsError):
        Warehouse(
            spark, warehouse.path, before_publishing=commit_conflicting_write
        ).table(SPEC).append(things((2, None, 0)))
    assert collect_sorted(warehouse.table(SPEC).read(), "id") == [(1,)]


def test_materialize_uses_checkpoint_dir_and_scratch_deletes_only_its_own_files(
    spark, things
):
    retained_df = materialize(things((1, None, 0)))
    with Scratch(spark) as scratch:
        scratch_df = scratch.materialize(retained_df)
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in retained_df.inputFiles() + scratch_df.inputFiles()
        )
        assert Path(scratch.path).is_dir()
    assert not Path(scratch.path).exists()
    assert retained_df.count() == 1


def test_table_is_smaller_than_default_parquet_write(spark, warehouse, tmp_path):
    df = spark.range(20_000, numPartitions=1).withColumn(
        "digest", md5(col("id").cast("string"))
    )
    df.write.parquet(str(tmp_path / "plain"))
    warehouse.store(replace(SPEC, date_column=None), df)
    output_dirs = (Path(warehouse.path), tmp_path / "plain")
    table_bytes, baseline_bytes = (
        sum(file.stat().st_size for file in path.rglob("*.parquet"))
        for path in output_dirs
    )
    assert table_bytes < 0.7 * baseline_bytes


def test_exchange_writes_retained_and_new_rows_concurrently(
    warehouse, things, monkeypatch
):
    table = warehouse.table(SPEC)
    table.overwrite(things((1, None, 0), (2, None, 0), (3, None, 0)))
    barrier = threading.Barrier(2, timeout=60)
    original_write = table._write

    def write_after_barrier(df):
        barrier.wait()
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_barrier)
    table.exchange(table.read_addressed().filter("id < 3"), things((1, None, 1)))
    assert collect_sorted(table.read(), "id", "value") == [(1, 1), (3, 0)]
