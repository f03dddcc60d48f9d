"""A versioned Parquet table with atomic commits and snapshot isolation.

Every write goes to a new directory, ``data/load=<id>``, and becomes visible once a metadata file
in ``versions/`` references it. Readers and later writes ignore uncommitted data from interrupted
writes. Data files are immutable, so a reader keeps the version it started with.

Upserts are merge-on-read: only the incoming rows are written, as a patch, and ``read`` applies the
patches to the base. Write cost therefore scales with the size of the change, not of the table. A
single writer is assumed; on a commit conflict, the losing writer raises ``FileExistsError`` and
publishes nothing.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from macroloom.functions.literals import as_column, map_lookup
from macroloom.functions.text import null_to_empty
from macroloom.operators.frames import empty_frame, latest_per_key
from macroloom.operators.skew import broadcast_if_small
from macroloom.operators.validation import validate_rows
from macroloom.storage.files import Folder
from macroloom.storage.versions import Layout, Version, VersionLog

SHARD_BYTES = 256 << 20
MAX_LOADS = 16
# Compaction rewrites the whole table once later loads exceed this fraction of the first's size.
REWRITE_THRESHOLD = 0.25


def is_table_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a ``Table`` has written to ``path``, including uncommitted writes."""
    folder = Folder(spark, path)
    return folder.exists() and (folder.has("versions") or folder.has("data"))


class Table:
    """A versioned Parquet table stored at ``path``.

    ``layout`` defaults to the layout of the latest version. ``expected_bytes`` determines the
    number of shards for a full write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        expected_bytes: int = 0,
    ) -> None:
        self.spark = spark
        self.path = path
        self._layout = layout
        self._shards = math.ceil(expected_bytes / SHARD_BYTES)
        self._data = Folder(spark, f"{path}/data")
        self._versions = VersionLog(Folder(spark, f"{path}/versions"))

    def version(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        latest = self._versions.newest()
        return replace(latest, layout=self._layout or latest.layout)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._versions.publish(self._emptied(schema))

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._rows(self._published())

    def find(self, *values) -> DataFrame:
        """Return rows whose ``shard_by`` column is in ``values``, scanning only their shards."""
        version = self._published()
        shards = [_shard(lit(value), version) for value in values]
        predicate = col("shard").isin(*shards) & col(version.layout.shard_by).isin(
            *values
        )
        return self._rows(version, lambda df: df.where(predicate))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to ``keys_df``, which has ``shard_by`` and any other key columns."""
        version, keys_df = self._published(), broadcast_if_small(keys_df)
        shards = [0]
        if version.shards > 1:
            shards_df = keys_df.select(
                _shard(version.layout.shard_by, version)
            ).distinct()
            shards = [shard for (shard,) in shards_df.collect()]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.where(col("shard").isin(shards)).join(
                keys_df, keys_df.columns, "left_semi"
            )

        return self._rows(version, filter_by_keys)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the data and schema, creating the table if needed."""
        empty_version = self._emptied(df.schema)
        self._versions.publish(
            replace(empty_version, base=[self._write_checked(df, empty_version)])
        )

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition without rewriting the files of the others."""
        current = self._published()
        load = self._write_checked(
            df.withColumn(current.layout.partition_by, lit(value)), current
        )
        replaced = current.replaced | {value: load}
        self._versions.publish(
            replace(current, base=[*current.base, load], replaced=replaced)
        )

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append rows and record the streaming ``batch_id``. Callers must ensure keys are new."""
        current = self._published()
        base = [*current.base, self._write_checked(df, current)]
        self._versions.publish(
            replace(current, base=base, batch_id=max(current.batch_id, batch_id))
        )
        if len(base) >= MAX_LOADS:
            self.compact()

    def upsert(self, df: DataFrame, batch_id: int = -1) -> None:
        """Insert or update rows by key, recording ``batch_id`` in the same commit."""
        current = self._published()
        if not current.layout.key:
            raise ValueError(f"the table at {self.path} has no key to merge on")
        patches = [*current.patches, self._write_checked(df, current)]
        self._versions.publish(
            replace(current, patches=patches, batch_id=max(current.batch_id, batch_id))
        )
        if len(patches) >= MAX_LOADS:
            self.compact()

    def compact(self) -> None:
        """Compact incremental loads, or rewrite and reshard the table once they are large."""
        current = self._published()
        initial = current.base[:1]
        appended = current.base[1:]

        def get_total_bytes(loads: list[str]) -> int:
            return sum(self._data.bytes_under(f"load={load}") for load in loads)

        def merge_loads(
            base: list[str], patches: list[str], target: Version = current
        ) -> list[str]:
            df = self._rows(replace(current, base=base, patches=patches))
            return [self.write_load(df, target)] if base or patches else []

        if get_total_bytes(
            appended + current.patches
        ) > REWRITE_THRESHOLD * get_total_bytes(initial):
            compacted = replace(
                current,
                shards=math.ceil(
                    get_total_bytes(current.base + current.patches) / SHARD_BYTES
                ),
            )
            compacted = replace(
                compacted,
                base=merge_loads(current.base, current.patches, compacted),
                patches=[],
                replaced={},
            )
        else:
            compacted = replace(
                current,
                base=initial + merge_loads(appended, []),
                patches=merge_loads([], current.patches),
            )
        self._versions.publish(compacted)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and aborted writes, for retention cleanup."""
        version = self.version()
        in_use = {f"load={load}" for load in version.base + version.patches}
        in_flight_prefix = f"load={_next_load_name(version)}"
        return [
            f"{self._data.path}/{name}"
            for name in sorted(self._data.names())
            if name not in in_use and name < in_flight_prefix
        ]

    def write_load(self, df: DataFrame, version: Version) -> str:
        """Write rows to a new, uncommitted load directory and return the load's name."""
        load = f"{_next_load_name(version)}-{uuid.uuid4().hex}"
        writer = self.arranged(df, version).write.partitionBy(version.layout.folders)
        writer.parquet(f"{self._data.path}/load={load}")
        return load

    def arranged(self, df: DataFrame, version: Version) -> DataFrame:
        """Apply the table schema and assign shards, then rebalance and sort if sharded."""
        layout, schema = version.layout, _schema(version)
        df = df.select(schema.names).to(schema)
        if not layout.shard_by:
            return df.withColumn("shard", lit(0))
        return (
            df.withColumn("shard", _shard(layout.shard_by, version))
            .hint("rebalance", "shard" if version.shards > 1 else layout.shard_by)
            .sortWithinPartitions(*layout.folders, *layout.sort_by)
        )

    def _published(self) -> Version:
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return version

    def _emptied(self, schema: StructType) -> Version:
        current = self.version()
        num_shards = self._shards or current.shards
        return Version(
            current.number,
            current.layout,
            schema.jsonValue(),
            num_shards,
            batch_id=current.batch_id,
        )

    def _write_checked(self, df: DataFrame, version: Version) -> str:
        load = self.write_load(df, version)
        layout = version.layout
        if layout.required:
            validate_rows(
                self._scan(version, [load]), layout.key, layout.required
            ).enforce()
        return load

    def _scan(self, version: Version, loads: list[str]) -> DataFrame:
        schema = _schema(version).add("load", "string").add("shard", "integer")
        if not loads:
            return empty_frame(self.spark, schema)
        paths = [f"{self._data.path}/load={load}" for load in loads]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data.path)
            .parquet(*paths)
        )
        if partition_col := version.layout.partition_by:
            # Partition directory names do not distinguish '' from null.
            df = df.withColumn(partition_col, null_to_empty(partition_col))
        if version.replaced:
            df = df.where(
                col("load")
                >= null_to_empty(map_lookup(partition_col, version.replaced))
            )
        return df

    def _rows(
        self,
        version: Version,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = filter_fn(self._scan(version, version.base))
        if version.patches:
            df = _apply_patches(
                df, filter_fn(self._scan(version, version.patches)), version.layout
            )
        return df.select(_schema(version).names)


def _apply_patches(base: DataFrame, patches: DataFrame, layout: Layout) -> DataFrame:
    """Merge patches into the base by key, scanning the base once.

    Without ``newest_by``, patches always take precedence, so small ones avoid shuffling the base.
    """
    key_cols = list(layout.key)
    order_cols = [*layout.newest_by, "load"]
    if layout.newest_by:
        return latest_per_key(base.unionByName(patches), key_cols, order_cols)
    return base.join(patches, key_cols, "left_anti").unionByName(
        latest_per_key(patches, key_cols, order_cols)
    )


def _next_load_name(version: Version) -> str:
    return f"v{version.number + 1:010d}"


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.schema).toNullable()


def _shard(value: Column | str, version: Version) -> Column:
    return pmod(xxhash64(as_column(value).cast("string")), lit(version.shards)).cast(
        "int"
    )
