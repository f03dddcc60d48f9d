"""Fit two-way (year and unit) fixed effects by least squares, for many panels at once.

A panel may have any number of units, but its number of years is small. Given the year effects, a
unit's effect is its mean residual, so the unit effects can be eliminated. This leaves one small
linear system in the year effects, to which each unit contributes additively. Each task computes
partial sums over its units, the sums are merged per panel, and the system is solved exactly.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

# The helpers below run on executors. Pickle them by value so the package is not required there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PANELS_PER_BATCH = 512


def fit_year_effects(df: DataFrame) -> DataFrame:
    """Regress ``value`` on ``year`` and ``unit`` fixed effects within each ``panel`` (a string key).

    Returns one row per panel and year with the year effect (``level``), the number of ``units``,
    and ``linked_to``, the earliest year connected to it through shared units. Only connected years
    are comparable. Within each connected set, the unit effects average zero.
    """
    unit_year_totals = df.groupBy("panel", "unit", "year").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    units = unit_year_totals.groupBy("panel", "unit").agg(
        collect_list(struct("year", "count", "total")).alias("cells")
    )
    partial_systems = (
        units.select("panel", "cells")
        .sortWithinPartitions("panel")
        .mapInArrow(
            _sum_partial_systems, "panel string, years array<int>, terms array<double>"
        )
    )
    return (
        partial_systems.repartition("panel")
        .sortWithinPartitions("panel")
        .mapInArrow(
            _solve_panel_systems,
            "panel string, year int, level double, units bigint, linked_to int",
        )
    )


@dataclass(frozen=True)
class _NormalEquations:
    """Normal equations for the year effects, with one row of ``terms`` per year.

    Each row holds the coefficients, the right-hand side, the unit count, a weight and a target.
    The unit effects sum to the sum of the targets minus the weighted sum of the year effects.
    """

    years: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(
        cls, unit: np.ndarray, year: np.ndarray, count: np.ndarray, total: np.ndarray
    ) -> Self:
        """Build a partial system from counts and totals per unit and year, sorted by unit."""
        years, year_indices = np.unique(year, return_inverse=True)
        counts, totals = np.zeros((2, unit[-1] - unit[0] + 1, len(years)))
        counts[unit - unit[0], year_indices], totals[unit - unit[0], year_indices] = (
            count,
            total,
        )
        unit_sizes = counts.sum(axis=1)
        weights = counts / unit_sizes[:, None]
        means = totals.sum(axis=1) / unit_sizes
        coefficients = np.diag(counts.sum(axis=0)) - counts.T @ weights
        rhs = totals.sum(axis=0) - means @ counts
        terms = (
            coefficients,
            rhs,
            np.bincount(year_indices),
            weights.sum(axis=0),
            means @ weights,
        )
        return cls(years, np.column_stack(terms))

    def plus(self, other: Self) -> Self:
        """Sum two systems over the union of their years."""
        years = np.union1d(self.years, other.years)
        terms = np.zeros((len(years), len(years) + 4))
        for system in (self, other):
            indices = np.searchsorted(years, system.years)
            terms[np.ix_(indices, [*indices, -4, -3, -2, -1])] += system.terms
        return _NormalEquations(years, terms)

    def solution(self) -> dict[str, np.ndarray]:
        """Solve the system and return this panel's ``fit_year_effects`` output columns."""
        coefficients = self.terms[:, :-4]
        rhs, unit_counts, weights, targets = self.terms[:, -4:].T
        reachable = (coefficients != 0) | np.eye(len(self.years), dtype=bool)
        while not np.array_equal(next_reachable := reachable @ reachable, reachable):
            reachable = next_reachable
        # Effects of connected years are identified only up to a constant. Adding the constraint
        # that unit effects sum to zero to each equation fixes it and makes the system nonsingular.
        year_effects = np.linalg.solve(
            coefficients + reachable * weights, rhs + reachable @ targets
        )
        return {
            "year": self.years,
            "level": year_effects,
            "units": unit_counts.astype(np.int64),
            "linked_to": self.years[reachable.argmax(axis=1)],
        }


def _merge_panel_systems(
    partial_systems: Iterable[tuple[str, _NormalEquations]],
) -> Iterator[tuple[tuple, tuple]]:
    """Sum consecutive partial systems of the same panel and yield (panels, systems) batches."""
    merged_systems = (
        (panel, reduce(_NormalEquations.plus, map(itemgetter(1), group)))
        for panel, group in groupby(partial_systems, key=itemgetter(0))
    )
    for batch in batched(merged_systems, _PANELS_PER_BATCH):
        yield tuple(zip(*batch))


def _sum_partial_systems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_partial_systems() -> Iterator[tuple[str, _NormalEquations]]:
        for batch in batches:
            panel_runs = pc.run_end_encode(batch["panel"])
            unit_indices = batch["cells"].value_parent_indices().to_numpy()
            fields = [
                unit_indices,
                *(field.to_numpy() for field in batch["cells"].flatten().flatten()),
            ]
            bounds = np.searchsorted(
                unit_indices, [0, *panel_runs.run_ends.to_pylist()]
            )
            for panel, (start, end) in zip(
                panel_runs.values.to_pylist(), pairwise(bounds)
            ):
                yield panel, _NormalEquations.of(
                    *(field[start:end] for field in fields)
                )

    for panels, systems in _merge_panel_systems(build_partial_systems()):
        years = [system.years for system in systems]
        terms = [system.terms.ravel() for system in systems]
        yield pa.record_batch({"panel": panels, "years": years, "terms": terms})


def _solve_panel_systems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_partial_systems() -> Iterator[tuple[str, _NormalEquations]]:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for panel, years, terms in zip(*columns):
                yield panel, _NormalEquations(years, terms.reshape(len(years), -1))

    for panels, systems in _merge_panel_systems(read_partial_systems()):
        solutions = [system.solution() for system in systems]
        panel_indices = np.repeat(
            np.arange(len(panels)), [len(system.years) for system in systems]
        )
        columns = {
            name: np.concatenate([solution[name] for solution in solutions])
            for name in solutions[0]
        }
        yield pa.record_batch(
            {"panel": pa.array(panels).take(panel_indices), **columns}
        )
