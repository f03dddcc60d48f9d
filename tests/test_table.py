"""Tests for table writes, upserts and reads."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from macroloom.operators.validation import PublishValidationError
from macroloom.storage.table import MAX_LOADS, SHARD_BYTES, Table
from macroloom.storage.versions import Layout
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

SCHEMA = "code string, kind string, stamp int, amount int"
LAYOUT = Layout(
    key=("code", "kind"), required=("amount",), partition_by="kind", shard_by="code"
)
INITIAL_ROWS = [("A", "x", 5, 1), ("A", "y", 5, 2), ("B", "x", 5, 3)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.overwrite(frame(*INITIAL_ROWS))
    return table


def test_create_initializes_missing_table_and_is_idempotent(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "new"), LAYOUT)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame().schema)
    assert table.read().dtypes == frame().dtypes
    table.upsert(frame(*INITIAL_ROWS))
    table.create(frame().schema)
    assert_rows(table.read(), INITIAL_ROWS)


def test_overwrite_replaces_all_rows_with_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    edge_case_rows = [("C", kind, None, 4) for kind in ("", "007", "X", "a/b=é %")]
    table.overwrite(frame(*edge_case_rows))
    assert_rows(table.read(), edge_case_rows)
    assert_rows(snapshot_df, INITIAL_ROWS)


@pytest.mark.parametrize(
    "rows", [[("C", "x", 1, 1), ("C", "x", 2, 2)], [("C", "x", 1, None)]]
)
def test_writes_reject_duplicate_keys_and_null_required_columns(table, frame, rows):
    with pytest.raises(PublishValidationError):
        table.overwrite(frame(*rows))
    with pytest.raises(PublishValidationError):
        table.replace_partition("x", frame(*rows))
    with pytest.raises(PublishValidationError):
        table.append(frame(*rows))
    with pytest.raises(PublishValidationError):
        table.upsert(frame(*rows))
    assert_rows(table.read(), INITIAL_ROWS)


def test_upsert_rejects_missing_column(table, frame):
    with pytest.raises(AnalysisException):
        table.upsert(frame(*INITIAL_ROWS).drop("stamp"))


def test_upsert_does_not_rewrite_existing_files(table, frame):
    original_files = set(table.read().inputFiles())
    table.upsert(frame(("A", "x", 0, 7), ("C", "z", 0, 8)))
    table.upsert(frame(("A", "x", 0, 6)))
    assert_rows(table.read(), [("A", "x", 0, 6), *INITIAL_ROWS[1:], ("C", "z", 0, 8)])
    assert original_files < set(table.read().inputFiles())


def test_reopened_table_uses_stored_layout_for_reads_and_upserts(spark, table, frame):
    reopened_table = Table(spark, table.path)
    reopened_table.upsert(frame(("A", "x", 0, 7)))
    assert_rows(
        Table(spark, table.path).find("A"), [("A", "x", 0, 7), ("A", "y", 5, 2)]
    )


def test_upsert_requires_key(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.overwrite(frame(*INITIAL_ROWS))
    with pytest.raises(ValueError, match="no key"):
        table.upsert(frame(*INITIAL_ROWS))


def test_failed_write_leaves_table_unchanged(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.overwrite(frame(*INITIAL_ROWS))
    failing_df = spark.range(4000, numPartitions=4).where(
        "assert_true(id < 3500, 'cut') IS NULL"
    )
    with pytest.raises(SparkRuntimeException, match="cut"):
        table.overwrite(failing_df)
    assert_rows(table.read(), INITIAL_ROWS)


def test_upsert_keeps_latest_record_by_ordering_column(spark, table, frame):
    timestamped_table = Table(spark, table.path, replace(LAYOUT, newest_by=("stamp",)))
    timestamped_table.upsert(frame(("A", "x", 4, 7), ("A", "y", 9, 8)))
    timestamped_table.upsert(frame(("A", "y", 6, 9), ("B", "x", 5, 0)))
    assert_rows(
        timestamped_table.read(), [("A", "x", 5, 1), ("A", "y", 9, 8), ("B", "x", 5, 0)]
    )
    assert get_executed_plan(timestamped_table.read()).count("FileScan") == 2


def test_replace_partition_drops_its_patches(table, frame):
    table.upsert(frame(("C", "x", 0, 7), ("C", "y", 0, 8)))
    table.replace_partition("x", frame(("D", "x", 0, 9)))
    expected = [("A", "y", 5, 2), ("C", "y", 0, 8), ("D", "x", 0, 9)]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(table.read(), expected)
    assert (len(table.version().base), table.version().patches) == (1, [])


def test_small_loads_are_compacted_without_rewriting_large_base(spark, table, frame):
    table.overwrite(
        spark.range(50_000).selectExpr(
            "md5(string(id)) code", "'x' kind", "0 stamp", "1 amount"
        )
    )
    (base_load,) = table.version().base
    table.replace_partition("y", frame(("A", "y", 0, 0), ("B", "y", 0, 0)))
    table.append(frame(("C", "y", 0, 0)))
    for amount in range(MAX_LOADS):
        table.upsert(frame(("A", "y", 0, amount)), batch_id=amount)

    version = table.version()
    assert (version.base[0], len(version.base), len(version.patches)) == (
        base_load,
        2,
        1,
    )
    assert version.batch_id == MAX_LOADS - 1
    expected = [("A", MAX_LOADS - 1), ("B", 0), ("C", 0)]
    assert_rows(table.read().where("kind = 'y'"), expected, "code", "amount")
    assert table.read().count() == 50_003


def test_concurrent_write_conflict_aborts_commit(spark, table, frame):
    class ConflictingTable(Table):
        def write_load(self, df, version):
            table.upsert(frame(("A", "x", 5, 1)))
            return super().write_load(df, version)

    with pytest.raises(FileExistsError):
        ConflictingTable(spark, table.path, LAYOUT).overwrite(frame(("Z", "x", 0, 0)))
    assert_rows(table.read(), INITIAL_ROWS)


def test_superseded_and_rejected_loads_are_listed_but_not_deleted(table, frame):
    with pytest.raises(PublishValidationError):
        table.overwrite(frame(("C", "x", 1, None)))
    assert table.unused_folders() == []
    table.overwrite(frame(("C", "x", 1, 1)))
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_reads_by_code_and_kind_prune_shards_and_partitions(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), LAYOUT, expected_bytes=4 * SHARD_BYTES)
    table.overwrite(frame(*((f"C{n}", kind, 0, n) for n in range(40) for kind in "xy")))
    table.upsert(frame(("C7", "x", 0, -7)))

    assert len({path.name for path in tmp_path.glob("data/*/*/shard=*")}) == 4
    assert collect_sorted_rows(table.find("C7", "C8"), "amount") == [
        (-7,),
        (7,),
        (8,),
        (8,),
    ]
    keys_df = frame(("C7", "x", 0, 0), ("C9", "y", 0, 0)).select("kind", "code")
    assert_rows(table.matching(keys_df), [("C7", "x", 0, -7), ("C9", "y", 0, 9)])
    plan = get_executed_plan(table.find("C7").where("kind = 'y'"))
    partition_filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "shard" in partition_filters and "kind" in partition_filters


def test_shard_count_scales_with_table_size(spark, tmp_path, table, frame, monkeypatch):
    large_table = Table(
        spark, str(tmp_path / "huge"), LAYOUT, expected_bytes=400_000 * SHARD_BYTES
    )
    large_table.create(frame().schema)
    assert (table.version().shards, large_table.version().shards) == (1, 400_000)

    monkeypatch.setattr("macroloom.storage.table.SHARD_BYTES", 10_000)
    table.upsert(frame(*((f"C{n}", "x", 0, n) for n in range(5000))))
    table.compact()
    assert table.version().shards > 3 and table.read().count() == 5003
    assert_rows(table.find("B", "C7"), [("B", "x", 5, 3), ("C7", "x", 0, 7)])
