"""Jobs that train models on all countries' series and evaluate them on held-out rows.

Each job reports its test metrics and fitted weights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, isnotnull, ln, percentile_approx

from macroloom.functions.measures import clip
from macroloom.model import COUNTRY_YEAR
from macroloom.operators import features
from macroloom.operators.features import TEST, TRAIN
from macroloom.operators.regression import (
    FEATURE_DECIMALS,
    SCORE_STEPS,
    LinearModel,
    fit_logistic_regression,
    fit_median_regression,
    compute_auc_metrics,
)
from macroloom.reporting import report_metrics
from macroloom.sources.tables import read_table
from macroloom.storage.workspace import checkpoint_frame

# On the natural log scale: the error tolerance, and the exponent limit to avoid double overflow.
_NOISE = 0.005
_LARGEST_EXPONENT = 700


def inflation_forecast(
    spark: SparkSession, data_dir: str, *, train_until: int = 2018
) -> DataFrame:
    """Forecast inflation for each year after ``train_until`` from the preceding years.

    The model estimates how far the previous year's rate reverts to the country's typical rate. Mean
    absolute error is reported for the model and a naive baseline that repeats the previous rate.
    """
    features_df = features.build_inflation_features(
        read_table(spark, data_dir, "observations")
    )
    features_df = checkpoint_frame(
        features_df.withColumn("step", col("actual") - col("naive"))
    )
    train_df = features_df.where((col("year") <= train_until) & isnotnull("step"))
    delta_model = fit_median_regression(
        train_df, features.INFLATION_FEATURES, "step", _NOISE
    )

    forecasts_df = features_df.where(col("year") > train_until).select(
        *COUNTRY_YEAR,
        (col("naive") + delta_model.value()).alias("predicted"),
        "actual",
        "naive",
    )
    metrics_df = forecasts_df.agg(
        count("actual").alias("test_rows"),
        avg(F.abs(col("predicted") - col("actual"))).alias("error"),
        avg(F.abs(col("naive") - col("actual"))).alias("naive_error"),
    )
    _report_model("inflation forecast", delta_model, metrics_df.first().asDict())
    return forecasts_df


def wage_imputation(
    spark: SparkSession, data_dir: str, *, test_every: int = 5, min_train_rows: int = 3
) -> DataFrame:
    """Impute wages for every year with CPI data, holding out every fifth year by default.

    Real wages change slowly, so the initial estimate is a line through the real wages of the
    nearest training years. A residual model trained on all countries corrects for drift and
    curvature. To avoid target leakage, a row's own wage is excluded from its estimate. Median test
    error is reported for the model and a baseline that copies the nearest training year.
    """
    features_df = features.build_wage_features(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "currency_history"),
        test_every,
        min_train_rows,
    )
    features_df = checkpoint_frame(
        features_df.withColumn("miss", col("real") - col("line"))
    )
    train_df = features_df.where(col("role") == TRAIN)
    residual_model = fit_median_regression(
        train_df, features.WAGE_FEATURES, "miss", _NOISE, passes=2
    )

    log_wage = col("price") + col("line") + residual_model.value()
    metrics_df = features_df.where(col("role") == TEST).agg(
        count("*").alias("test_rows"),
        percentile_approx(F.abs(log_wage - ln("actual")), 0.5).alias("error"),
        percentile_approx(F.abs(col("copied") - ln("actual")), 0.5).alias("copy_error"),
    )
    _report_model("wage imputation", residual_model, metrics_df.first().asDict())
    predicted = exp(clip(log_wage, -_LARGEST_EXPONENT, _LARGEST_EXPONENT))
    return features_df.select(
        *COUNTRY_YEAR, "role", "actual", predicted.alias("predicted")
    )


def redenomination_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_decimals: int = FEATURE_DECIMALS,
    score_steps: int = SCORE_STEPS,
) -> DataFrame:
    """Score each wage change as a possible redenomination, using the currency history as labels.

    Even years form the training set and odd years the test set. High-scoring changes missing from
    the history are candidates for inclusion. Training rounds features to ``feature_decimals``, and
    the reported AUC uses ``score_steps`` score bins. The returned scores are not rounded.
    """
    history_df = read_table(spark, data_dir, "currency_history")
    features_df = checkpoint_frame(
        features.build_wage_step_features(
            read_table(spark, data_dir, "observations"), history_df
        )
    )
    train_df = features_df.where(col("role") == TRAIN)
    classifier = fit_logistic_regression(
        train_df, features.STEP_FEATURES, "listed", feature_decimals
    )

    scored_df = features_df.withColumn("score", classifier.probability()).drop(
        *features.STEP_FEATURES
    )
    test_metrics = compute_auc_metrics(
        scored_df.where(col("role") == TEST), "score", "listed", score_steps
    )
    _report_model("redenomination classifier", classifier, test_metrics)
    return scored_df


def _report_model(name: str, model: LinearModel, test_metrics: dict) -> None:
    report_metrics(name, test_metrics)
    report_metrics(f"{name} weights", model.terms())
