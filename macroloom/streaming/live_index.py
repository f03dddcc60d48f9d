"""Compute a rebased index per series from a stream of revisions, with state keyed by country."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from macroloom.functions.measures import index_value
from macroloom.model import KEY, SERIES_KEY
from macroloom.operators.skew import deduplicate_arrow_batches

_OBSERVATION_SCHEMA = (
    "indicator_type string, year int, instant bigint, revision_id bigint, value double"
)
_CHANGE_SCHEMA = (
    "country_code string, indicator_type string, year int, value double, base double"
)


def live_index(revisions: DataFrame, base_year: int) -> DataFrame:
    """Emit rows whose ``value`` or ``value_rebased`` changes with each batch of valid revisions.

    A country's state holds one observation per indicator and year, so it is bounded by the year
    range. Revisions are partially deduplicated before the shuffle to limit skew from hot keys.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        old_state = {
            tuple(row[:2]): tuple(row[2:])
            for row in (state.get[0] if state.exists else ())
        }
        new_state = dict(old_state)
        for batch in batches:
            for _, indicator, year, *version in batch.to_numpy().tolist():
                new_state[indicator, year] = max(
                    tuple(version), new_state.get((indicator, year), ())
                )
        if new_state != old_state:
            state.update(
                ([obs_key + version for obs_key, version in new_state.items()],)
            )
        values = {obs_key: version[-1] for obs_key, version in new_state.items()}
        changed_keys = {
            obs_key
            for obs_key in new_state
            if old_state.get(obs_key, [None])[-1] != values[obs_key]
        }
        changes = [
            (*key, indicator, year, value, values.get((indicator, base_year)))
            for (indicator, year), value in values.items()
            if (indicator, year) in changed_keys
            or (indicator, base_year) in changed_keys
        ]
        if changes:
            yield pd.DataFrame(
                changes, columns=[*SERIES_KEY, "year", "value", "base"], dtype=object
            )

    ingested_micros = unix_micros("ingested_at").alias("instant")
    versions = revisions.select(
        *SERIES_KEY, "year", ingested_micros, "revision_id", "value"
    )
    by_country = deduplicate_arrow_batches(
        versions, KEY, ["instant", "revision_id"]
    ).groupBy("country_code")
    changes_df = by_country.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        f"figures array<struct<{_OBSERVATION_SCHEMA}>>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumn("value_rebased", index_value("value", "base")).drop(
        "base"
    )
