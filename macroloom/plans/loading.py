"""Jobs that publish the store and keep it up to date.

Update jobs first seed the store from the observations if it does not exist yet.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, when

from macroloom.functions.measures import index_value
from macroloom.model import (
    BASE_YEAR,
    COUNTRY_YEAR,
    CPI,
    KEY,
    PUBLISHERS,
    RUN_TIME,
    SERIES_KEY,
)
from macroloom.operators.series import value_in_year, rebase_to_year
from macroloom.operators.validation import failed_checks, has_country_code, is_valid
from macroloom.operators.vintages import (
    effective_revisions,
    build_validity_intervals,
    apply_revisions,
)
from macroloom.plans.extracts import cpi_extract
from macroloom.sources.tables import read_table, table_bytes
from macroloom.storage.store import REVISIONS_LAYOUT, select_display_rows, open_store
from macroloom.storage.table import Table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import unique_path, checkpoint_frame, stage_as_parquet

# Not sharded by country to avoid skew: a key can have any number of versions, all in one shard.
HISTORY = Layout(key=(*KEY, "version_no"))


def store_publish(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Validate and publish the observations to the store, then read back the dashboard rows.

    The store is created if it is missing, and fully overwritten otherwise.
    """
    table = _store(spark, data_dir, store)
    table.overwrite(read_table(spark, data_dir, "observations"))
    return select_display_rows(table.read())


def staged_row_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    accepted: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Route staged revisions to the accepted or quarantine table and return validation results.

    Both tables retain revisions from earlier loads, which are included in the results.
    """
    revisions = read_table(spark, data_dir, "revisions")
    accepted_table = _add_revisions(
        revisions.where(is_valid()), accepted or unique_path(spark, "accepted")
    )
    quarantine_table = quarantine_invalid_revisions(revisions, quarantine)
    results_df = (
        accepted_table.read()
        .withColumn("failed", lit(""))
        .unionByName(quarantine_table.read())
    )
    return results_df.select(
        "revision_id", (col("failed") == "").alias("valid"), "failed"
    )


def revision_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert the staged revisions and return the store with each row's merge action.

    Only inserted and updated rows are written. The upsert is idempotent.
    """
    table = _open_or_seed_store(
        data_dir, store, read_table(spark, data_dir, "observations")
    )
    revisions = read_table(spark, data_dir, "revisions")
    quarantine_invalid_revisions(revisions, quarantine)
    action = when(isnull("stored"), "inserted").otherwise("updated")
    effective_df = effective_revisions(table.read(), revisions.where(is_valid()))
    changes_df = stage_as_parquet(
        effective_df.withColumn("action", action).drop("stored"), "changes"
    )
    table.upsert(changes_df)
    store_df = table.read()
    return store_df.join(changes_df.select(*KEY, "action"), list(KEY), "left").select(
        *store_df.columns, coalesce("action", lit("kept")).alias("action")
    )


def incremental_rebase(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Apply revisions to a rebased store, recomputing only affected series, and return the changes.

    A revision changes only its own row, but a new or revised base value changes the whole series.
    """
    observations_df = read_table(spark, data_dir, "observations")
    table = _open_or_seed_store(
        data_dir, store, rebase_to_year(observations_df, base_year)
    )
    revisions = read_table(spark, data_dir, "revisions").where(is_valid())
    affected_df = table.matching(revisions.select(*SERIES_KEY).distinct())

    value = col("value")
    old_value = col("stored.value")
    base_cols = {
        "base": value_in_year(value, base_year),
        "old_base": value_in_year(old_value, base_year),
    }
    result_cols = {
        "old_value": old_value,
        "old_rebased": col("stored.value_rebased"),
        "value_rebased": index_value(value, "base"),
        "changed": ~(value.eqNullSafe(old_value) & equal_null("base", "old_base")),
    }
    comparison_df = (
        apply_revisions(affected_df, revisions)
        .withColumns(base_cols)
        .withColumns(result_cols)
    )
    changes_df = checkpoint_frame(
        comparison_df.where(col("changed") | col("revised")).drop("stored", *base_cols)
    )
    table.upsert(changes_df)
    return changes_df.where("changed").select(
        *SERIES_KEY, "year", "old_value", "value", "old_rebased", "value_rebased"
    )


def cpi_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the CPI partition from the raw API responses and compare old and new values."""
    table = _open_or_seed_store(
        data_dir, store, read_table(spark, data_dir, "observations")
    )

    def read_stored_cpi(value_alias: str) -> DataFrame:
        cpi_df = table.read().where(col("indicator_type") == CPI)
        return cpi_df.select(*COUNTRY_YEAR, col("value").alias(value_alias))

    old_df = read_stored_cpi("old_value")
    new_df = cpi_extract(spark, data_dir, last_year=run_time.year).where(
        has_country_code()
    )
    audit_cols = {"source": lit(PUBLISHERS[CPI]), "ingested_at": lit(run_time)}
    table.replace_partition(CPI, new_df.withColumns(audit_cols))
    outcome = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .when(col("old_value") == col("new_value"), "same")
        .otherwise("revised")
    )
    comparison_df = old_df.join(
        read_stored_cpi("new_value"), list(COUNTRY_YEAR), "full"
    )
    return comparison_df.withColumn("outcome", outcome)


def revision_history(
    spark: SparkSession, data_dir: str, *, history: str | None = None
) -> DataFrame:
    """Publish every version of each observation with its validity interval (SCD Type 2)."""
    table = Table(spark, history or unique_path(spark, "history"), HISTORY)
    revisions = read_table(spark, data_dir, "revisions").where(is_valid())
    table.overwrite(
        build_validity_intervals(read_table(spark, data_dir, "observations"), revisions)
    )
    return table.read()


def _store(spark: SparkSession, data_dir: str, path: str | None) -> Table:
    return open_store(spark, path, table_bytes(spark, data_dir, "observations"))


def _open_or_seed_store(data_dir: str, path: str | None, seed_df: DataFrame) -> Table:
    table = _store(seed_df.sparkSession, data_dir, path)
    if not table.exists():
        table.overwrite(seed_df)
    if mismatched_cols := set(table.read().columns) ^ set(seed_df.columns):
        raise ValueError(
            f"the store at {table.path} is of another kind than this job keeps: "
            f"they differ in {', '.join(sorted(mismatched_cols))}"
        )
    return table


def quarantine_invalid_revisions(revisions: DataFrame, path: str | None) -> Table:
    """Quarantine invalid revisions with their failed checks, at ``path`` or in a new table."""
    invalid_df = revisions.where(~is_valid()).withColumn("failed", failed_checks())
    return _add_revisions(
        invalid_df, path or unique_path(revisions.sparkSession, "quarantine")
    )


def _add_revisions(revisions: DataFrame, path: str) -> Table:
    table = Table(revisions.sparkSession, path, REVISIONS_LAYOUT)
    write = table.upsert if table.exists() else table.overwrite
    write(revisions.distinct())
    return table
