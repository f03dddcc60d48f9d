"""Corpus table schemas, readers, and the row key used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from macroloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Composite row key. It is never null and distinguishes different texts that share a doc_id.
KEY = ["id", "variant"]
KEY_SCHEMA = "id long, variant long"

_MAX_ID = (1 << 63) - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def key_columns() -> list[Column]:
    """Return the ``KEY`` columns, derived from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id.isNull(), "text").alias("variant"),
    ]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    By default a batch holds 10,000 texts, and the JVM and Python each keep several copies of it.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, str(4 << 20))
    )


def encode_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null UTF-8 bytes, and ``extra_cols`` for Python tasks."""
    use_small_batches(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def wrap_rows_with_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and add ``KEY``."""
    return docs.select(struct("*").alias("row"), *key_columns(), *extra_cols)
