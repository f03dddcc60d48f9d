"""Job metrics reporting: skipped rows, row counts per stage and test errors.

Row counts are collected as observed metrics while the job runs, so they need no extra scan::

    with Tally() as tally:
        cpi_extract(spark, data_dir).write.parquet(output)
    tally.read()["cpi pages"]["unusable"]

Spark double-counts tasks when it retries a stage after losing an executor. Observed counts are
therefore for monitoring only; counts in a job's output are always computed as aggregates.
"""

import logging
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

log = logging.getLogger("macroloom")

_active_collectors: ContextVar[tuple["Tally", ...]] = ContextVar(
    "open_tallies", default=()
)


@dataclass
class _ObservedMetrics:
    observation: Observation
    frame: DataFrame
    metrics: list[Column]

    def read(self) -> dict:
        """Return the observed metrics, blocking until the DataFrame has been computed."""
        try:
            return self.observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty stages along with their metrics.
            return self.frame.agg(*self.metrics).first().asDict()


class Tally:
    """Context manager that collects metrics from every job built inside its ``with`` block."""

    def __init__(self) -> None:
        self._stages: dict[str, _ObservedMetrics | dict] = {}

    def __enter__(self) -> Self:
        self._token = _active_collectors.set((*_active_collectors.get(), self))
        return self

    def __exit__(self, *error) -> None:
        _active_collectors.reset(self._token)

    def read(self) -> dict[str, dict]:
        """Return metrics by stage. Blocks until the result is computed, so run an action first."""
        return {
            stage: metrics.read() if isinstance(metrics, _ObservedMetrics) else metrics
            for stage, metrics in self._stages.items()
        }


def _record(stage: str, metrics: _ObservedMetrics | dict) -> None:
    for collector in _active_collectors.get():
        collector._stages[stage] = metrics


def report_metrics(stage: str, metrics: dict) -> None:
    """Log precomputed metrics and record them in all active collectors."""
    log.info(
        "%s: %s", stage, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    _record(stage, metrics)


def observe_counts(
    df: DataFrame, stage: str, weight: str | None = None, **conditions: Column
) -> DataFrame:
    """Return ``df`` with observed counts of all rows and of rows matching each named condition.

    ``weight`` names a column holding the raw row count of each pre-aggregated row. For streaming
    DataFrames, the counts appear in each micro-batch's progress report under the stage name.
    """
    row_weight = col(weight) if weight else lit(1)
    metrics = [
        coalesce(F.sum(when(condition, row_weight)), lit(0)).alias(name)
        for name, condition in {"rows": lit(True), **conditions}.items()
    ]
    if df.isStreaming:
        return df.observe(stage, *metrics)
    observation = Observation()
    _record(stage, _ObservedMetrics(observation, df, metrics))
    return df.observe(observation, *metrics)
