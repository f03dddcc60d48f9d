"""Jobs that run each corpus operator on the ``documents`` table and report counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from macroloom.llm.classifier import fit_classifier
from macroloom.llm.decontamination import find_contamination
from macroloom.llm.documents import read_corpus
from macroloom.llm.language_model import score_documents, train_language_model
from macroloom.llm.packing import pack_documents
from macroloom.llm.personal_data import find_personal_data
from macroloom.llm.quality import score_quality
from macroloom.llm.repetition import flag_repetition
from macroloom.llm.sharding import build_shards_from_files, reshard
from macroloom.llm.simhash import find_near_duplicate_groups
from macroloom.llm.substring_dedup import remove_repeated_words
from macroloom.llm.suffix_dedup import remove_repeated_bytes
from macroloom.sources.tables import table_path


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` and report removals per document.

    ``n_repeated`` counts the bytes in repeats of at least half that length, removed or not.
    """
    docs = read_corpus(spark, data_dir)
    report_bytes = (min_bytes + 1) // 2
    return remove_repeated_bytes(
        docs, min_bytes=min_bytes, report_bytes=report_bytes
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_length("repeated").alias("n_repeated"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize documents, pack them into sequences, and report each piece's placement."""
    pieces = pack_documents(read_corpus(spark, data_dir), capacity=max_tokens)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    max_labels: int = 10_000,
    max_risk: float = 0.5,
) -> DataFrame:
    """Score each document using its text, its source and its (source, language) group."""
    docs = read_corpus(spark, data_dir)
    classifier = fit_classifier(
        docs, read_corpus(spark, data_dir, "labels"), max_labels=max_labels
    )
    return score_quality(docs, classifier, max_risk=max_risk).select(
        "doc_id",
        "kept",
        (1 - col("junk")).alias("quality"),
        (1 - col("junk_prior")).alias("site_quality"),
        col("toxic").alias("toxicity"),
    )


def masked_lm_scoring(
    spark: SparkSession, data_dir: str, *, passes: int = 2
) -> DataFrame:
    """Train a masked language model on the corpus, and score each document with it."""
    docs = read_corpus(spark, data_dir)
    return score_documents(docs, train_language_model(docs, passes=passes))


def benchmark_decontamination(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Report each document's number of matching benchmark items and its maximum containment."""
    docs = read_corpus(spark, data_dir)
    items = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(
        docs, items, shingle_words=shingle_words, threshold=threshold
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
    )


def min_cost_resharding(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Rebalance the table's files into shards of equal byte size and report each row's location."""
    old_shards = build_shards_from_files(
        spark, table_path(data_dir, "documents"), shards
    )
    resharded = reshard(old_shards, [1] * shards).read()
    return resharded.select(
        "row.doc_id",
        "size",
        zeroifnull(crc32(col("row.text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, *, min_words: int = 20
) -> DataFrame:
    """Deduplicate long word sequences, keeping the first, and report removals per document."""
    return remove_repeated_words(
        read_corpus(spark, data_dir), min_words=min_words
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emails, IP addresses, card numbers, phone numbers and secrets in each document."""

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repetition_rules(
    spark: SparkSession, data_dir: str, *, max_longest: int = 200
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filters."""
    return flag_repetition(
        read_corpus(spark, data_dir), max_longest=max_longest
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, radius=radius
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
