"""Revision merging, version history and as-of lookups for stored observations.

The version with the latest ``ingested_at`` takes precedence, with ties broken by the highest
``revision_id``. Stored rows have no revision ID, so any revision wins a timestamp tie with them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from macroloom.model import KEY, SERIES_KEY
from macroloom.operators.frames import latest_per_key
from macroloom.operators.requests import in_range, join_packed_series
from macroloom.operators.skew import MAX_GROUP_ROWS
from macroloom.operators.timeline import Timeline, apply_timeline_steps

PRECEDENCE = ("ingested_at", "revision_id")

_REVISABLE_COLUMNS = ("country_name", "value", "source", "ingested_at")


def with_null_revision_id(stored: DataFrame) -> DataFrame:
    """Add a null ``revision_id`` so that stored rows can be ranked alongside revisions."""
    return stored.withColumn("revision_id", lit(None).cast("long"))


def effective_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key with its ``stored`` row, unless that row is newer."""
    return _join_revisions(stored, revisions, "right").where("revised")


def apply_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions by key, adding a ``revised`` flag and the original ``stored`` row."""
    return _join_revisions(stored, revisions, "full")


def _join_revisions(stored: DataFrame, revisions: DataFrame, how: str) -> DataFrame:
    old = stored.select(*KEY, struct(*stored.drop(*KEY).columns).alias("stored"))
    latest_revisions = latest_per_key(revisions, KEY, PRECEDENCE)
    new = latest_revisions.select(*KEY, struct(*_REVISABLE_COLUMNS).alias("new"))
    is_same_or_newer = col("new.ingested_at") >= col("stored.ingested_at")
    is_revised = coalesce(is_same_or_newer, isnull("stored"))
    merged = {
        name: when(is_revised, col("new")[name]).otherwise(col("stored")[name])
        for name in _REVISABLE_COLUMNS
    }
    return (
        old.join(new, list(KEY), how)
        .withColumns(merged | {"revised": is_revised})
        .drop("new")
    )


def _versions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union stored rows with revisions, deduplicating the revisions by key and ``ingested_at``."""
    columns = (*KEY, *PRECEDENCE, "value")
    deduped = latest_per_key(
        revisions.select(*columns), (*KEY, "ingested_at"), ["revision_id"]
    )
    return with_null_revision_id(stored).select(*columns).unionByName(deduped)


def build_validity_intervals(
    stored: DataFrame, revisions: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build each observation's SCD Type 2 history, with version numbers and validity intervals."""
    ingested_at = col("ingested_at")
    value = col("value")

    def build_intervals(timeline: Timeline) -> Timeline:
        return (
            timeline.with_next("next_instant", ingested_at)
            .where(~ingested_at.eqNullSafe(col("next_instant")))
            .with_previous("previous_value", value)
            .where(~value.eqNullSafe(col("previous_value")))
            .with_number("version_no")
            .with_next("valid_to", ingested_at)
        )

    versions = Timeline(_versions(stored, revisions), KEY, PRECEDENCE)
    history = apply_timeline_steps(
        versions, build_intervals, revisions.select(*KEY), max_group_rows
    )
    return history.select(
        *KEY, "version_no", "value", ingested_at.alias("valid_from"), "valid_to"
    )


def figures_as_of(
    requests: DataFrame,
    stored: DataFrame,
    revisions: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the observations known as of ``requested_at`` for each request and series.

    A direct join would pair every request for a hot key with every revision of that key. This
    as-of join instead unions both into one timeline and forward-fills the latest version.
    """
    versions = _versions(stored, revisions)
    keys = stored.select(*KEY).unionByName(revisions.select(*KEY))
    years_by_series = keys.groupBy(*SERIES_KEY).agg(collect_set("year").alias("years"))
    request_events = join_packed_series(requests, years_by_series, SERIES_KEY).select(
        "request_id",
        *SERIES_KEY,
        explode(F.filter("years", in_range)).alias("year"),
        col("requested_at").alias("instant"),
    )
    version_events = versions.select(
        *KEY,
        "revision_id",
        col("ingested_at").alias("instant"),
        struct("value", "ingested_at").alias("version"),
    )
    # Nulls sort first, so a version (null request_id) precedes requests with the same timestamp.
    events = Timeline(
        request_events.unionByName(version_events, allowMissingColumns=True),
        KEY,
        ("instant", "request_id", "revision_id"),
    )
    filled_events = apply_timeline_steps(
        events,
        lambda timeline: timeline.with_previous("known", col("version")),
        requests.select(*SERIES_KEY).unionByName(revisions.select(*SERIES_KEY)),
        max_group_rows,
    )
    return filled_events.where(isnotnull("request_id") & isnotnull("known")).select(
        "request_id", "country_code", "year", "known.*"
    )
