"""Low-dimensional k-nearest-neighbour search without an all-pairs comparison.

A k-d tree partitions the points into cells of roughly equal size. Each query point first searches
its own cell to get an upper bound on its search radius. It then probes the nearest cells within
that radius to tighten the bound, and finally every remaining cell still in range. The tree takes
9 bytes per cell, and a task processes only one cell and its queries at a time.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from macroloom.operators.skew import lookup_join
from macroloom.reporting import observe_counts
from macroloom.storage.workspace import checkpoint_frame

# The helpers below run on executors. Pickle them by value so the package need not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_POINTS = 1024
_MIN_CELL_POINTS = 64
_LEVELS_PER_PASS = 10
_SAMPLE_PER_CELL = 16
_MIN_SAMPLE = 1024
_PAIRS_PER_BLOCK = 1 << 20
_QUERIES_PER_BLOCK = 1024
_MARGIN = 1 + 1e-9


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    cell_points: int = CELL_POINTS,
    visits: float = math.inf,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point, given its ``id`` and ``vector``.

    The output columns are ``id``, ``place`` (rank), ``neighbour`` and ``distance``.

    The search is exact by default. ``visits`` only affects performance: it is the number of cells
    probed first to tighten the search radius. A ``radius_factor`` below 1 makes the search
    approximate by skipping cells beyond that fraction of the radius. Those cells are numerous but
    cover little of the search volume.
    """
    points = checkpoint_frame(points)
    # Among duplicate vectors, only the first k + 1 can be neighbours and only one needs a query.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = checkpoint_frame(
        points.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k + 1)
    )
    grid = _fit_grid(candidates, cell_points)

    cells = _assign_cells(candidates, grid)
    initial_probes = checkpoint_frame(
        cells.groupBy("cell").applyInArrow(
            lambda cell: _plan_initial_probes(grid, k + 1, radius_factor, visits, cell),
            "seeker string, at array<double>, radius double, cells array<bigint>",
        )
    )
    first_pass = checkpoint_frame(
        initial_probes.join(
            _probe_cells(initial_probes, cells, k + 1, "cell visits"), "seeker"
        )
    )
    # A query below the probe limit has already searched every cell within its radius.
    remaining_probes = _plan_remaining_probes(
        first_pass.where(F.size("cells") >= visits), grid, k + 1, radius_factor
    )
    second_pass = _probe_cells(
        remaining_probes, cells, k + 1, "further cell visits"
    ).toDF("seeker", "further")
    all_matches = coalesce(concat("closest", "further"), "closest")
    matches_by_vector = first_pass.join(second_pass, "seeker", "left").select(
        col("at").alias("vector"),
        F.slice(sort_array(all_matches), 1, k + 1).alias("closest"),
    )
    neighbours = F.slice(
        F.filter("closest", lambda match: match["neighbour"] != col("id")), 1, k
    )
    return (
        lookup_join(points, matches_by_vector, ["vector"], "inner")
        .select("id", posexplode(neighbours).alias("position", "near"))
        .select(
            "id",
            (col("position") + 1).alias("place"),
            "near.neighbour",
            "near.distance",
        )
    )


@dataclass(frozen=True)
class _Grid:
    """A balanced k-d tree over rotated axes. Node n has children 2n and 2n + 1."""

    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    depth: int

    def cuts_below(self, sample: pa.Table, levels: int) -> pa.Table:
        """Compute recursive median splits of a cell's sample along the axis of greatest spread."""
        subsets = {
            sample["cell"][0].as_py(): _to_matrix(sample["vector"]) @ self.rotation
        }
        splits = []
        for _ in range(levels):
            subsets, parents = {}, subsets
            for node, subset in parents.items():
                axis = np.abs(subset - np.median(subset, axis=0)).mean(axis=0).argmax()
                splits.append(
                    {"node": node, "axis": axis, "cut": np.median(subset[:, axis])}
                )
                halves = np.array_split(
                    subset[subset[:, axis].argsort()], min(len(subset), 2)
                )
                subsets.update(enumerate(halves, 2 * node))
        return pa.Table.from_pylist(splits)

    def deepened(self, splits: pa.Table, levels: int) -> "_Grid":
        """Return a copy of the grid with ``levels`` additional levels of splits."""
        padding = (0, len(self.cut) * ((1 << levels) - 1))
        axes = np.pad(self.axis, padding)
        thresholds = np.pad(self.cut, padding)
        nodes = splits["node"].to_numpy()
        axes[nodes], thresholds[nodes] = (
            splits["axis"].to_numpy(),
            splits["cut"].to_numpy(),
        )
        return _Grid(self.rotation, axes, thresholds, self.depth + levels)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each vector."""
        rotated = vectors @ self.rotation
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (rotated[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes

    def touched(
        self, vectors: np.ndarray, radii: np.ndarray, max_cells: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell IDs for the nearest ``max_cells`` cells within each radius."""
        rotated = vectors @ self.rotation
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.int64)
        cell_offsets = np.zeros_like(vectors)
        for _ in range(self.depth):
            split_offset = rotated[rows, self.axis[nodes]] - self.cut[nodes]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[nodes]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radii[rows]
            near_children = 2 * nodes + (split_offset > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
            if max_cells < math.inf:
                nearest = _nearest_per_row(
                    rows, np.linalg.norm(cell_offsets, axis=1), max_cells
                )
                rows = rows[nearest]
                nodes = nodes[nearest]
                cell_offsets = cell_offsets[nearest]
        return rows, nodes


def _fit_grid(points: DataFrame, cell_points: int) -> _Grid:
    """Build the k-d tree in passes, splitting cells in parallel until they reach the target size.

    Each split is computed from a bounded sample. Sampling only affects load balance; every point
    is still assigned to a cell.
    """
    num_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    target_cells = max(
        1, num_points / cell_points, min(parallelism, num_points // _MIN_CELL_POINTS)
    )
    depth = math.ceil(math.log2(target_cells))

    def sample_vectors(size: int) -> DataFrame:
        return points.select("vector").sample(
            min(1.0, size / max(num_points, 1)), seed=0
        )

    sample = np.array(
        [row.vector for row in sample_vectors(_MIN_SAMPLE).collect()] or [[0.0]]
    )
    centred = sample - sample.mean(axis=0)
    rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
    grid = _Grid(rotation, np.zeros(1, np.int8), np.zeros(1), 0)
    while levels := min(depth - grid.depth, _LEVELS_PER_PASS):
        sample_size = max(_SAMPLE_PER_CELL << grid.depth + levels, _MIN_SAMPLE)
        grid = grid.deepened(
            _compute_splits(
                _assign_cells(sample_vectors(sample_size), grid), grid, levels
            ),
            levels,
        )
    return grid


def _compute_splits(sample: DataFrame, grid: _Grid, levels: int) -> pa.Table:
    cells = sample.groupBy("cell")
    schema = "node bigint, axis bigint, cut double"
    return cells.applyInArrow(
        lambda cell: grid.cuts_below(cell, levels), schema
    ).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _assign_cells(points: DataFrame, grid: _Grid) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(grid.home(_to_matrix(batch["vector"])))
            )

    return points.mapInArrow(add_cell_ids, f"{points.schema.toDDL()}, cell bigint")


def _nearest_per_row(rows: np.ndarray, distances: np.ndarray, k: float) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances per row, sorted by row and distance."""
    order = np.lexsort((distances, rows))
    return order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]


def _plan_initial_probes(
    grid: _Grid, k: int, radius_factor: float, visits: float, cell: pa.Table
) -> pa.Table:
    """Select the cells to probe first for each distinct vector in ``cell``, including its own."""
    queries = cell.filter(cell["copy_no"].to_numpy() == 1)
    if not len(queries):
        return _build_probe_table(
            queries, np.empty(0, int), np.empty(0, int), np.empty(0)
        )
    vectors = _to_matrix(queries["vector"])
    radii = np.full(len(queries), np.inf)
    if len(cell) >= k:
        _, _, distances = _find_nearest_within_radius(
            vectors, _to_matrix(cell["vector"]), k, None
        )
        radii = distances[k - 1 :: k] * _MARGIN
    own_cell_id = cell["cell"][0].as_py()
    rows, cell_ids = grid.touched(vectors, radii * radius_factor, visits)
    rows = np.concatenate([rows[cell_ids != own_cell_id], np.arange(len(queries))])
    cell_ids = np.concatenate(
        [cell_ids[cell_ids != own_cell_id], np.full(len(queries), own_cell_id)]
    )
    return _build_probe_table(queries, rows, cell_ids, radii)


def _build_probe_table(
    queries: pa.Table, rows: np.ndarray, cell_ids: np.ndarray, radii: np.ndarray
) -> pa.Table:
    columns = [
        queries["id"],
        queries["vector"],
        radii,
        _group_cells_by_row(rows, cell_ids, len(queries)),
    ]
    return pa.table(columns, names=["seeker", "at", "radius", "cells"])


def _group_cells_by_row(
    rows: np.ndarray, cell_ids: np.ndarray, num_rows: int
) -> pa.Array:
    """Group (row index, cell ID) pairs into one list of cell IDs for each of ``num_rows`` rows."""
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets, cell_ids[order])


def _plan_remaining_probes(
    first_pass: DataFrame, grid: _Grid, k: int, radius_factor: float
) -> DataFrame:
    """Tighten each query's radius using ``closest`` and list the unprobed cells still in range."""

    def add_cells_in_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BLOCK):
                block = batch.slice(start, _QUERIES_PER_BLOCK)
                radii = block["radius"].to_numpy() * radius_factor
                rows, cell_ids = grid.touched(_to_matrix(block["at"]), radii, math.inf)
                yield block.append_column(
                    "reached", _group_cells_by_row(rows, cell_ids, len(block))
                )

    radius = least("radius", get("closest", k - 1)["distance"] * _MARGIN)
    queries = first_pass.select("seeker", "at", radius.alias("radius"), "cells")
    probes = queries.mapInArrow(
        add_cells_in_range, f"{queries.schema.toDDL()}, reached array<bigint>"
    )
    return probes.withColumn("cells", array_except("reached", "cells"))


def _probe_cells(
    queries: DataFrame, candidates: DataFrame, k: int, stage: str
) -> DataFrame:
    """Search each query's ``cells`` and return its ``closest`` matches within the radius, if any."""
    probes = queries.select(explode("cells").alias("cell"), "seeker", "at", "radius")
    candidates_by_cell = candidates.withColumnRenamed("cell", "home").groupBy("home")
    cogrouped = (
        observe_counts(probes, stage).groupBy("cell").cogroup(candidates_by_cell)
    )
    matches = cogrouped.applyInArrow(
        lambda cell_queries, cell: _search_cell(k, cell_queries, cell),
        "seeker string, neighbour string, distance double",
    )
    closest = F.slice(sort_array(collect_list(struct("distance", "neighbour"))), 1, k)
    return matches.groupBy("seeker").agg(closest.alias("closest"))


def _search_cell(k: int, queries: pa.Table, cell: pa.Table) -> pa.Table:
    """Return up to ``k`` nearest points in one cell for each query."""
    cell = cell.sort_by("id")
    query_idx = np.empty(0, int)
    candidate_idx = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(cell):
        query_idx, candidate_idx, distances = _find_nearest_within_radius(
            _to_matrix(queries["at"]),
            _to_matrix(cell["vector"]),
            k,
            queries["radius"].to_numpy(),
        )
    query_ids = queries["seeker"].take(query_idx)
    neighbour_ids = cell["id"].take(candidate_idx)
    return pa.table(
        {"seeker": query_ids, "neighbour": neighbour_ids, "distance": distances}
    )


def _find_nearest_within_radius(
    queries: np.ndarray, candidates: np.ndarray, k: int, radii: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest candidates within each query's radius.

    Returns query indices, candidate indices and distances, nearest first for each query. A matrix
    product prefilters candidates with a floating-point tolerance, then exact distances are computed.
    """
    centroid = candidates.mean(axis=0)
    centred_candidates = candidates - centroid
    candidate_sq_norms = (centred_candidates**2).sum(axis=1)
    block_size = max(1, _PAIRS_PER_BLOCK // len(candidates))
    blocks = []
    for start in range(0, len(queries), block_size):
        centred_queries = queries[start : start + block_size] - centroid
        query_sq_norms = (centred_queries**2).sum(axis=1)
        scores = candidate_sq_norms - 2 * centred_queries @ centred_candidates.T
        if radii is None:
            thresholds = np.partition(scores, k - 1, axis=1)[:, k - 1]
        else:
            thresholds = radii[start : start + block_size] ** 2 - query_sq_norms
        tolerance = 1e-13 * (query_sq_norms + candidate_sq_norms.max())
        query_idx, candidate_idx = np.nonzero(
            scores <= (thresholds + tolerance)[:, None]
        )
        distances = np.linalg.norm(
            queries[start + query_idx] - candidates[candidate_idx], axis=1
        )
        nearest = _nearest_per_row(query_idx, distances, k)
        blocks.append(
            (start + query_idx[nearest], candidate_idx[nearest], distances[nearest])
        )
    return tuple(np.concatenate(parts) for parts in zip(*blocks))
