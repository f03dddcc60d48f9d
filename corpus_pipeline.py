"""Pipeline from raw documents to packed training sequences, built on ``macroloom.llm``.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
but the last preserve the input columns, including any extra ones. Every stage accepts an empty
DataFrame, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from macroloom.llm.classifier import fit_classifier
from macroloom.llm.decontamination import drop_contaminated
from macroloom.llm.documents import read_corpus
from macroloom.llm.packing import pack_documents
from macroloom.llm.personal_data import redact_personal_data
from macroloom.llm.quality import drop_low_quality
from macroloom.llm.simhash import drop_near_duplicates
from macroloom.storage.workspace import stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic, null and empty texts. Null ids, null sites and duplicates may remain."""
    return drop_low_quality(
        docs, fit_classifier(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Null ids sort last, and all empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null texts and clean duplicate rows are kept."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and packed position of each document chunk.

    A null text becomes a single EOS token.
    """
    # Earlier stages have filled the executor heaps, so limit memory use during tokenization.
    return pack_documents(docs, capacity=1024, chunk_bytes=2 << 20)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
