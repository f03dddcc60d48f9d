"""Jobs that restate currency units, convert values to USD and validate the corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    ln,
    log10,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from macroloom.functions.measures import apply_redenominations, positive_or_null
from macroloom.model import COUNTRY_YEAR, CPI, KEY
from macroloom.operators.currency import (
    is_wage,
    rates_by_country,
    restate_rates,
    restate_wages,
    with_usd_wages,
    with_usd_values,
    with_redenominations,
    with_exchange_rates,
)
from macroloom.operators.series import country_year_window, build_wage_price_panel
from macroloom.reporting import observe_counts
from macroloom.sources import wages
from macroloom.sources.tables import read_table


def redenominate_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored wages in the current currency, leaving price indices unchanged."""
    restated = restate_wages(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "currency_history"),
    )
    return restated.select(*KEY, "reported_value", "value", "events_applied")


def euro_rate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate exchange rates from before a country's euro adoption as EUR per USD."""
    restated = restate_rates(
        read_table(spark, data_dir, "fx_rates"),
        read_table(spark, data_dir, "currency_history"),
    )
    return restated.select(
        *COUNTRY_YEAR, "published_rate", "exchange_rate", "converted"
    )


def usd_conversion(
    spark: SparkSession, data_dir: str, *, wages_only: bool = False
) -> DataFrame:
    """Add a USD value to each observation, using the unadjusted rate for its country and year."""
    stored = read_table(spark, data_dir, "observations").select(*KEY, "value")
    converted = with_usd_values(
        stored, read_table(spark, data_dir, "fx_rates"), wages_only
    )
    return observe_counts(converted, "dollar values", with_usd=isnotnull("value_usd"))


def redenomination_fx_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the exchange rates before each recorded redenomination were restated.

    If the rate drops by roughly the redenomination factor in the switch year, the earlier rate is
    still in the old currency.
    """
    events = read_table(spark, data_dir, "currency_history").select(
        "country_code", posexplode("events").alias("position", "event")
    )
    rates = rates_by_country(
        read_table(spark, data_dir, "fx_rates")
        .where(col("exchange_rate") > 0)
        .join(events, "country_code", "left_semi")
    )
    switch_year = col("switch_year")
    ratio = col("rate_ratio")
    restatement_status = (
        when(ratio.isNull(), "unknown")
        .when(F.abs(ln(ratio) - ln("factor")) < F.abs(ln(ratio)), "not_restated")
        .otherwise("restated")
    )
    return (
        events.select(
            "country_code", (col("position") + 1).alias("event_no"), "event.*"
        )
        .join(rates, "country_code", "left")
        .withColumn(
            "rate_ratio", col("rates")[switch_year - 1] / col("rates")[switch_year]
        )
        .withColumn("verdict", restatement_status)
        .drop("rates")
    )


def usd_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD wage ratio across each currency change, with and without corrections."""
    stored = read_table(spark, data_dir, "observations").where(is_wage())
    joined = read_table(spark, data_dir, "currency_history").join(
        stored, "country_code", "left"
    )
    usd_wages = with_usd_wages(
        with_exchange_rates(joined, read_table(spark, data_dir, "fx_rates"))
    )

    def build_event(kind: str, year: Column) -> Column:
        return struct(lit(kind).alias("kind"), year.alias("change_year"))

    redenominations = transform(
        "events.switch_year", lambda year: build_event("redenomination", year)
    )
    euro_adoption = array(build_event("euro", col("adoption_year")))
    currency_events = coalesce(concat(redenominations, euro_adoption), euro_adoption)
    is_usable = (col("reported_value") > 0) & (col("published_rate") > 0)
    wage_point = when(is_usable, struct("year", "uncorrected_usd", "wage_usd"))
    is_before_change = col("year") < col("change_year")
    group_cols = ("country_code", "kind", "change_year")
    return (
        usd_wages.select("*", inline(currency_events))
        .where(isnotnull("change_year"))
        .groupBy(*group_cols)
        .agg(
            F.max(when(is_before_change, wage_point)).alias("before"),
            F.min(when(~is_before_change, wage_point)).alias("after"),
        )
        .select(
            *group_cols,
            col("before.year").alias("year_before"),
            col("after.year").alias("year_after"),
            try_divide("after.uncorrected_usd", "before.uncorrected_usd").alias(
                "raw_ratio"
            ),
            try_divide("after.wage_usd", "before.wage_usd").alias("corrected_ratio"),
        )
    )


def wage_break_detection(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Find real wage jumps or drops of at least ``factor``, likely unrecorded currency events."""
    return _real_wage_steps(spark, data_dir, factor).where(isnotnull("direction"))


def redenomination_proposals(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Propose redenomination entries based on persistent drops in real wages.

    A drop adjacent to a jump is treated as an outlier, not a currency change. For other drops, the
    proposed ``factor`` is the nearest power of ten and ``remaining_ratio`` is the residual ratio
    after applying it. The switch year falls between ``earliest_year`` and ``latest_year``.
    """
    prev_direction, next_direction = (
        fn("direction").over(country_year_window()) for fn in (lag, lead)
    )
    proposed_factor = F.pow(10, F.round(-log10("real_ratio")))
    return (
        _real_wage_steps(spark, data_dir, factor)
        .withColumn(
            "is_stray",
            prev_direction.eqNullSafe("jump") | next_direction.eqNullSafe("jump"),
        )
        .where((col("direction") == "drop") & ~col("is_stray"))
        .select(
            "country_code",
            (col("previous_year") + 1).alias("earliest_year"),
            col("year").alias("latest_year"),
            proposed_factor.alias("factor"),
            (col("real_ratio") * proposed_factor).alias("remaining_ratio"),
        )
    )


def implied_rate_check(
    spark: SparkSession, data_dir: str, *, margin: float = 1.5
) -> DataFrame:
    """Validate the corrected exchange rates against the rates implied by the wage feed.

    The sector feed reports each wage in both local currency and USD, which implies an independent
    rate in that year's currency. ``applied_rate`` is the effective divisor a run would apply to
    that wage. If they differ by more than a factor of ``margin``, a currency change is misrecorded.
    """
    history = read_table(spark, data_dir, "currency_history")
    rates = restate_rates(read_table(spark, data_dir, "fx_rates"), history)
    implied = wages.implied_rates(read_table(spark, data_dir, "wage_sectors"))
    scale = apply_redenominations(lit(1.0), col("year"), col("events"))
    return (
        with_redenominations(with_exchange_rates(implied, rates), history)
        .select(
            *implied.columns,
            (positive_or_null("exchange_rate") / scale).alias("applied_rate"),
        )
        .withColumn("ratio", col("applied_rate") / col("implied_rate"))
        .withColumn("agrees", col("ratio").between(1 / margin, margin))
    )


def _real_wage_steps(spark: SparkSession, data_dir: str, factor: float) -> DataFrame:
    """Compute consecutive real wage ratios; ``direction`` flags changes of at least ``factor``."""
    panel = build_wage_price_panel(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "currency_history"),
        [CPI],
    )
    real_wages = panel.withColumn(
        "real", positive_or_null("wage") / positive_or_null(CPI)
    ).where(isnotnull("real"))
    wage_ratios = real_wages.select(
        *COUNTRY_YEAR,
        lag("year").over(country_year_window()).alias("previous_year"),
        try_divide("real", lag("real").over(country_year_window())).alias("real_ratio"),
    )
    ratio = col("real_ratio")
    direction = when(ratio <= 1 / factor, "drop").when(ratio >= factor, "jump")
    return wage_ratios.withColumn("direction", direction)
