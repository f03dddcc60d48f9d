"""Reshard a corpus to a new shard count or new shard sizes with minimal data movement.

A shard is a sequence of Parquet files listed in a manifest. A minimum-cost flow determines how many
bytes move from each source shard to each target, and each transfer is a contiguous block of rows.
A file contained in one block needs only a manifest update. A file that spans a block boundary is
split and rewritten, so at most one file per transfer is reread, regardless of corpus size.
"""

import re
import uuid
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StructType

from macroloom.llm.flow import solve_min_cost_flow
from macroloom.operators.frames import empty_frame
from macroloom.operators.skew import size_aware_join
from macroloom.storage.workspace import unique_path, stage_as_parquet

_ROW_OVERHEAD = 8
_PAGE_ROWS = 4096


class Shards(NamedTuple):
    """A sharded dataset's row ``schema`` and ``manifest`` (shard, position, file, rows, bytes)."""

    schema: StructType
    manifest: DataFrame

    def read(self) -> DataFrame:
        """Read each ``row`` as a struct with its ``size``, ``shard`` and gapless index ``slot``."""
        first_slot = _exclusive_running_sum("rows", ["shard"], ["position"]).alias(
            "first"
        )
        files = self.manifest.select("file", "shard", first_slot)
        rows = size_aware_join(_scan(self.manifest, self.schema), files, ["file"])
        return rows.select(
            "row", "size", "shard", (col("first") + col("index")).alias("slot")
        )


def build_shards_from_files(spark: SparkSession, path: str, n_shards: int) -> Shards:
    """Build a manifest that hashes a Parquet table's existing files into at most ``n_shards``."""
    rows = spark.read.option("recursiveFileLookup", True).parquet(path)
    shard = pmod(F.hash(substring_index("file", "/", -1)), lit(n_shards))
    files = _aggregate_file_stats(_with_file_metadata(rows)).withColumn("shard", shard)
    return Shards(rows.schema, stage_as_parquet(_numbered(files, ["file"]), "manifest"))


def open_shards(spark: SparkSession, folder: str) -> Shards:
    """Load the shards that ``reshard`` wrote to ``folder``."""
    schema = spark.read.parquet(f"{folder}/schema").schema
    return Shards(schema, spark.read.parquet(f"{folder}/manifest"))


def reshard(
    source: Shards,
    capacities: Sequence[int],
    *,
    folder: str | None = None,
    costs: np.ndarray | None = None,
) -> Shards:
    """Redistribute rows into shards proportional to ``capacities``, within one row per transfer.

    A row's size is the UTF-8 byte length of its ``text`` (0 if null) plus 8. Rows are never split,
    so a very large row can leave a shard empty. Duplicate texts, duplicate rows and all columns
    are preserved. ``costs`` gives an integer cost per byte for each source and target shard pair;
    by default, staying in the same shard is free and all moves cost the same. Rewritten files go to
    a new ``folder``, with the manifest written last. Source files are not modified, and any that
    the new manifest references must remain in place.
    """
    if not any(capacities) or min(capacities) < 0:
        raise ValueError(
            "capacities must not be negative, and at least one must be positive"
        )
    spark = source.manifest.sparkSession
    folder = folder or unique_path(spark, "shards")
    empty_frame(spark, source.schema).write.parquet(f"{folder}/schema")
    blocks = broadcast(_plan_transfer_blocks(source.manifest, capacities, costs))
    files = source.manifest.withColumn(
        "offset", _exclusive_running_sum("bytes", ["shard"], ["position"])
    )
    starts_in_block = col("offset").between(col("start"), col("end") - 1)
    files = stage_as_parquet(
        files.join(blocks, "shard").where(starts_in_block), "transfers"
    )
    fits_in_block = col("offset") + col("bytes") <= col("end")
    split_files = files.where(~fits_in_block).select("file", "shard", "offset")
    entries = files.where(fits_in_block).unionByName(
        _rewrite_split_files(split_files, blocks, source.schema, f"{folder}/files"),
        allowMissingColumns=True,
    )
    # Sort unmoved files first so their rows keep their slots.
    sort_key = struct(
        ~col("shard").eqNullSafe(col("target")), "shard", "position", "file"
    )
    entries = entries.withColumns({"order": sort_key, "shard": col("target")})
    _numbered(entries, ["order"]).write.parquet(f"{folder}/manifest")
    return open_shards(spark, folder)


def _plan_transfer_blocks(
    manifest: DataFrame, capacities: Sequence[int], costs: np.ndarray | None
) -> DataFrame:
    """Split each source ``shard`` into one byte range per ``target``, unmoved range first."""
    shard_bytes = dict(manifest.groupBy("shard").sum("bytes").collect())
    supplies = [
        shard_bytes.get(shard, 0) for shard in range(max(shard_bytes, default=0) + 1)
    ]
    boundaries = (
        sum(supplies) * cumulative // sum(capacities)
        for cumulative in accumulate(capacities, initial=0)
    )
    flow = solve_min_cost_flow(
        supplies, [end - start for start, end in pairwise(boundaries)], costs
    )
    blocks, ends = [], [0] * len(supplies)
    for shard, target in sorted(flow, key=lambda edge: (edge[0] != edge[1], edge)):
        start, ends[shard] = ends[shard], ends[shard] + flow[shard, target]
        blocks.append(
            {"shard": shard, "target": target, "start": start, "end": ends[shard]}
        )
    types = {
        "shard": pa.int32(),
        "target": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
    return manifest.sparkSession.createDataFrame(
        pa.Table.from_pylist(blocks, pa.schema(types))
    )


def _rewrite_split_files(
    split_files: DataFrame, blocks: DataFrame, schema: StructType, path: str
) -> DataFrame:
    """Write each row to the block containing its byte midpoint, and return the new files' stats.

    Only row sizes are shuffled, with running sums computed per page. Text is never shuffled.
    """
    rows = _scan(split_files, schema)
    page = floor(col("index") / _PAGE_ROWS).alias("page")
    row_sizes = stage_as_parquet(
        rows.select("file", "index", "size", page), "row-sizes"
    )
    pages = row_sizes.groupBy("file", "page").agg(F.sum("size").alias("bytes"))
    offset = (
        col("offset") + _exclusive_running_sum("bytes", ["file"], ["page"])
    ).alias("offset")
    pages = pages.join(broadcast(split_files), "file").select(
        "file", "page", "shard", offset
    )
    midpoint = (
        col("offset")
        + _exclusive_running_sum("size", ["file", "page"], ["index"])
        + expr("size div 2")
    )
    assignments = (
        row_sizes.join(pages, ["file", "page"])
        .withColumn("middle", midpoint)
        .join(blocks, "shard")
    )
    assignments = assignments.where(col("middle").between(col("start"), col("end") - 1))
    index_bounds = (F.min("index").alias("first"), F.max("index").alias("last"))
    row_ranges = broadcast(
        stage_as_parquet(
            assignments.groupBy("file", "target").agg(*index_bounds), "parts"
        )
    )
    assigned_rows = rows.join(row_ranges, "file").where(
        col("index").between(col("first"), col("last"))
    )
    # The partition column name must not collide with any data column.
    partition_col = f"shard_{uuid.uuid4().hex[:8]}"
    assigned_rows.select("row.*", col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(path)
    written_rows = (
        split_files.sparkSession.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    target = regexp_extract("file", f"/{partition_col}=([0-9]+)/", 1).cast("int")
    return _aggregate_file_stats(_with_file_metadata(written_rows)).withColumn(
        "target", target
    )


def _scan(files: DataFrame, schema: StructType) -> DataFrame:
    """Read the listed files. As with any file scan, their paths are held on the driver."""
    paths = (unquote(row.file) for row in files.select("file").collect())
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    reader = files.sparkSession.read.schema(schema).option("recursiveFileLookup", True)
    return _with_file_metadata(reader.parquet(*escaped_paths))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        (zeroifnull(octet_length("text")).cast("long") + _ROW_OVERHEAD).alias("size"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )


def _aggregate_file_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("file").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def _numbered(files: DataFrame, order_cols: list[str]) -> DataFrame:
    position = row_number().over(Window.partitionBy("shard").orderBy(order_cols)) - 1
    return files.select("shard", position.alias("position"), "file", "rows", "bytes")


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of the window partition."""
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))
