"""Test that skew handling balances partitions and returns the same rows as the standard code paths.

Thresholds are lowered so that a key with a few thousand rows counts as a hot key.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, spark_partition_id

from macroloom.operators import ranking, skew, vintages
from macroloom.operators.requests import explode_fetch_requests
from macroloom.plans.loading_sql import REVISION_HISTORY
from macroloom.plans.retrieval_sql import FETCH_AS_OF
from macroloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    get_executed_plan,
    observation,
    request_row,
    revision,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Simulate a cluster with many shuffle partitions and automatic broadcast joins disabled."""
    cluster_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share a key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(9000, numPartitions=12).selectExpr(
        "id", key_expr, "double(id % 7) AS measure"
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_enables_aqe_skew_join_against_aggregate(spark, facts):
    totals_df = facts.groupBy("key").agg(F.sum("id").alias("total"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            facts.join(totals_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew.lookup_join(facts, totals_df, ["key"])
        )
        assert_rows(
            skew.lookup_join(facts, totals_df, ["key"]),
            collect_sorted_rows(facts.join(totals_df, "key", "left")),
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, lookup_df: skew.salted_join(
            facts, lookup_df, ["key"], "id", share=50
        ),
        lambda facts, lookup_df: skew.size_aware_join(
            facts, lookup_df, ["key"], max_bytes=300
        ),
    ],
)
def test_salted_joins_balance_partitions_and_match_plain_join(facts, join):
    totals_df = facts.where("id < 700").groupBy("key").agg(F.sum("id").alias("total"))
    joined_df = join(facts, totals_df)
    assert_rows(joined_df, collect_sorted_rows(facts.join(totals_df, "key", "left")))
    assert (
        largest_partition_fraction(joined_df.where("total IS NULL OR total <> id"))
        < 0.15
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark, facts):
    def get_join_plan(name_length: int) -> str:
        lookup_df = spark.range(3).selectExpr(
            "string(id) key", f"repeat('x', {name_length}) name"
        )
        return get_executed_plan(
            skew.size_aware_join(facts, lookup_df, ["key"], max_bytes=300)
        )

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(200)


def test_row_numbering_splits_large_groups_across_partitions(facts):
    df = facts.fillna("none")
    order_by = [desc("measure"), "id"]
    numbered_df = ranking.number_within(df, ["key"], order_by)
    expected_df = df.select(
        "*",
        row_number().over(Window.partitionBy("key").orderBy(*order_by)),
        count("*").over(Window.partitionBy("key")),
    )
    assert_rows(numbered_df, collect_sorted_rows(expected_df))
    assert (
        largest_partition_fraction(ranking.number_rows(df, ["key", *order_by])) < 0.15
    )


def test_ties_share_rank_across_range_partitions(facts):
    df = facts.fillna("none")
    group_keys_df = df.select("key")
    ranked_df = ranking.rank_descending(
        df, group_keys_df, "measure", ["id"], max_group_rows=100
    )
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("measure")))
    assert_rows(ranked_df, collect_sorted_rows(df.withColumn("place", rank)))


@pytest.fixture
def busy_figure(tables):
    """Write tables where one key has most revisions and requests, with ties and long constant runs."""
    rng = random.Random(5)

    def random_code() -> str:
        return rng.choice(["HOT", "HOT", f"C{rng.randrange(40):02}"])

    revisions = []
    for revision_id in range(3000):
        day_offset = rng.randrange(-100, 900)
        value = 1 if 200 < day_offset < 600 else rng.randrange(3)
        revisions += [
            revision(revision_id, random_code(), 2000, value, day_offset)
        ] * rng.randint(1, 2)
    requests = [
        request_row(
            n,
            "fetch",
            [random_code()],
            "cpi",
            requested_at=day(rng.choice([n - 150, 7])),
        )
        for n in range(1500)
    ]
    observations = [
        observation(code, year, 9) for code in ("HOT", "C01") for year in (2000, 2001)
    ]
    return tables(
        observations=observations, revisions=revisions, view_requests=requests
    )


def test_revision_history_matches_sql_for_hot_key(spark, busy_figure):
    observations_df, revisions_df = (
        read_table(spark, busy_figure, t) for t in ("observations", "revisions")
    )
    intervals_df = vintages.build_validity_intervals(
        observations_df, revisions_df, max_group_rows=100
    )
    assert skew.RANGE_ID_COL in get_executed_plan(intervals_df)
    assert_matches_sql(intervals_df, REVISION_HISTORY, busy_figure)


def test_as_of_lookup_matches_sql_for_hot_key(spark, busy_figure):
    observations_df, revisions_df = (
        read_table(spark, busy_figure, t) for t in ("observations", "revisions")
    )
    requests_df = explode_fetch_requests(
        read_table(spark, busy_figure, "view_requests")
    )
    result = vintages.figures_as_of(
        requests_df, observations_df, revisions_df, max_group_rows=100
    )
    assert skew.RANGE_ID_COL in get_executed_plan(result)
    assert_matches_sql(result, FETCH_AS_OF, busy_figure)


def test_lookup_join_matches_int_and_long_keys(spark):
    int_df = spark.sql("SELECT 1 AS key")
    long_df = spark.sql("SELECT 1L AS key, 'one' AS name")
    assert_rows(skew.lookup_join(int_df, long_df, ["key"]), [(1, "one")])


def test_salted_join_bounds_row_replication(spark):
    facts = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 20000) AS key"
    )
    joined_df = skew.salted_join(
        facts, facts.select("key").distinct(), ["key"], "id", share=1
    )
    assert joined_df.count() == 90_000 and largest_partition_fraction(joined_df) < 0.1


def test_salted_joins_support_nullable_mixed_type_composite_keys(facts):
    df = facts.withColumn("year", expr("nullif(id % 4, 0)"))
    join_keys = ["key", "year"]
    totals_df = df.where("id < 700").groupBy(join_keys).agg(F.sum("id").alias("total"))
    for how in ("left", "inner"):
        expected = collect_sorted_rows(df.join(totals_df, join_keys, how))
        assert_rows(
            skew.size_aware_join(df, totals_df, join_keys, max_bytes=0, how=how),
            expected,
        )
        assert_rows(
            skew.salted_join(df, totals_df, join_keys, "id", share=50, how=how),
            expected,
        )
