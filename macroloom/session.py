"""SparkSession builder and default configuration for the jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only if not already set on the session, e.g. via spark-submit --conf.
TUNING = {
    # A row can hold a whole document, so a batch of 4096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Series and sketches are small, so a task can buffer many before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("macroloom").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
