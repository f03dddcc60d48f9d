"""Test that resharding preserves all rows and limits the bytes moved and files rewritten."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from macroloom.llm.sharding import build_shards_from_files, open_shards, reshard
from tests.llm.corpus import frame, edge_case_rows, sorted_rows


def validated_shard_sizes(rows) -> Counter:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.fixture(scope="module")
def four_shards(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "many files")
    rows = [(n, "same" if n % 3 == 0 else "é" * (n % 21)) for n in range(12_000)]
    frame(spark, rows[:7000], partitions=14).write.parquet(path)
    frame(spark, rows[7000:], partitions=1).write.mode("append").parquet(path)
    return reshard(build_shards_from_files(spark, path, 4), [1] * 4)


@pytest.mark.parametrize("capacities", [[1] * 5, [1, 0, 3]])
def test_moves_only_excess_bytes_and_rewrites_only_split_files(four_shards, capacities):
    resharded = reshard(four_shards, capacities)
    before = four_shards.read().collect()
    after = resharded.read().collect()
    assert sorted(row.row for row in after) == sorted(row.row for row in before)
    old_sizes = validated_shard_sizes(before)
    new_sizes = validated_shard_sizes(after)
    target_sizes = Counter(
        dict(enumerate(np.array(capacities) * old_sizes.total() / sum(capacities)))
    )
    assert all(
        abs(new_sizes[shard] - target_sizes[shard]) <= 2 * 48 for shard in range(5)
    )
    source_shards = {row.row.doc_id: row.shard for row in before}
    moved_bytes = sum(
        row.size for row in after if row.shard != source_shards[row.row.doc_id]
    )
    assert moved_bytes == pytest.approx((old_sizes - target_sizes).total(), abs=4 * 48)
    assert (
        four_shards.manifest.join(resharded.manifest, "file", "left_anti").count() <= 4
    )


def test_transfer_costs_determine_target_shards(four_shards):
    costs = np.array([[0, 9], [9, 0], [9, 1], [1, 9]])
    source_shards = {row.row.doc_id: row.shard for row in four_shards.read().collect()}
    after = reshard(four_shards, [1, 1], costs=costs).read().collect()
    moves = Counter((source_shards[row.row.doc_id], row.shard) for row in after)
    assert {move for move, count in moves.items() if count > 20} == {
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    }


def test_preserves_edge_case_rows_and_columns_and_rejects_existing_output(
    spark, tmp_path
):
    docs = frame(spark, edge_case_rows(), _metadata=[0] * len(edge_case_rows()))
    docs.write.parquet(str(tmp_path / "old"))
    shards = build_shards_from_files(spark, str(tmp_path / "old"), 24)
    output_dir = str(tmp_path / "new")
    reshard(shards, [1] * 24, folder=output_dir)
    rows = open_shards(spark, output_dir).read().collect()
    assert sorted_rows(row.row for row in rows) == sorted_rows(docs.collect())
    assert validated_shard_sizes(rows).total() == sum(
        len((text or "").encode()) + 8 for _, text in edge_case_rows()
    )
    with pytest.raises(Exception, match="already exists"):
        reshard(shards, [1], folder=output_dir)
