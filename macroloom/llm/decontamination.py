"""Detect short benchmark items inside long documents using only native Spark expressions.

The Jaccard similarity between an item and a long document that contains it is tiny, so no single
MinHash threshold works for all sizes. As in LSH Ensemble (Zhu et al. 2016), items are partitioned
by size, and each partition has its own parameters: the length of its bottom-k MinHash signatures,
and the maximum hash included in a document sketch. Signatures are longer than the number of
shingles a match may be missing, so there are no false negatives. Candidates are verified exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from macroloom.llm.documents import KEY, key_columns, wrap_rows_with_key
from macroloom.operators.skew import broadcast_if_small, lookup_join, size_aware_join
from macroloom.storage.workspace import stage_as_parquet

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Require this many matching signature hashes, so one boilerplate phrase does not yield a candidate.
_MIN_HASH_MATCHES = 3


def find_contamination(
    docs: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` (``item_id``, ``containment``), sorted by item.

    An item matches if the text contains at least ``threshold`` (default 0.8) of its distinct
    shingles of ``shingle_words`` (default 5) words. Words are lowercased runs of letters and
    digits. Texts and items that are null, empty or shorter than one shingle never match. Items with
    identical shingle sets are deduplicated, keeping the smallest id. Every row gets a result, even
    with a null or duplicate id. Other columns are ignored. Signatures are broadcast if their size
    is at most ``broadcast_bytes`` (default 128 MB).
    """
    return _match_benchmark_items(docs, items, **options).select(
        "row.doc_id", "matches"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _match_benchmark_items(docs, items, **options)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _match_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    shingle_sets_df = stage_as_parquet(
        _build_item_shingle_sets(items, shingle_words), "benchmark-items"
    )
    signatures_df = stage_as_parquet(
        _build_item_signatures(shingle_sets_df, threshold), "benchmark-signatures"
    )
    sketches_df = _build_document_sketches(docs, signatures_df, shingle_words)
    item_hashes_df = signatures_df.select("hash", "item", "needed")
    hits_df = size_aware_join(
        sketches_df, item_hashes_df, ["hash"], broadcast_bytes, "inner"
    )
    pairs_df = hits_df.groupBy(*KEY, "item", "needed").count()
    pairs_df = pairs_df.where(col("count") >= least("needed", lit(_MIN_HASH_MATCHES)))
    candidates_agg = collect_list(struct("item_id", "text")).alias("candidates")
    candidates_df = stage_as_parquet(
        lookup_join(pairs_df, shingle_sets_df, ["item"])
        .groupBy(KEY)
        .agg(candidates_agg),
        "candidates",
    )

    def verify_candidates(doc_shingles: Column) -> Column:
        def compute_containment(item: Column) -> Column:
            item_shingles = array_distinct(
                _build_shingles(item.text, shingle_words, _join_words)
            )
            containment = F.size(array_intersect(doc_shingles, item_shingles)) / F.size(
                item_shingles
            )
            return struct(
                item.item_id.alias("item_id"), containment.alias("containment")
            )

        scored_items = transform("candidates", compute_containment)
        return sort_array(
            F.filter(scored_items, lambda item: item.containment >= threshold)
        )

    matches = _bind_once(
        _build_shingles(col("row.text"), shingle_words, _join_words), verify_candidates
    )
    joined_df = wrap_rows_with_key(docs).join(
        broadcast_if_small(candidates_df), KEY, "left"
    )
    when_no_candidates = when(col("candidates").isNull(), array())
    return joined_df.select(
        "row", when_no_candidates.otherwise(matches).alias("matches")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a variable, so lambdas do not recompute it per element."""
    return transform(array(value), func)[0]


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_shingles(text: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each ``width``-word shingle in order; return null if there are none."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words) - width)
        ngrams = transform(
            starts, lambda start: combine(*(words[start + i] for i in range(width)))
        )
        return when(F.size(words) >= width, ngrams)

    return _bind_once(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), build_ngrams
    )


def _build_item_shingle_sets(items: DataFrame, width: int) -> DataFrame:
    """Deduplicate items by ``shingles``, keep the minimum id and text, and add a surrogate key."""
    shingles = sort_array(
        array_distinct(_build_shingles(col("text"), width, _join_words))
    )
    shingle_sets_df = items.select(
        "item_id", "text", shingles.alias("shingles")
    ).dropna(subset="shingles")
    min_aggs = (F.min(name).alias(name) for name in ("item_id", "text"))
    return (
        shingle_sets_df.groupBy("shingles")
        .agg(*min_aggs)
        .withColumn("item", monotonically_increasing_id())
    )


def _build_item_signatures(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Build each item's bottom-k signature, with k set by the maximum size of its partition.

    Sizes within a partition differ by a factor of at most 1.25. Shingles shared by several items
    rank last; otherwise a template phrase would pair all its items with every document using it.
    """

    def get_min_overlap(size: Column) -> Column:
        return ceil(size * threshold - 1e-9)

    size = F.size("shingles")
    hashes_df = shingle_sets.select(
        "item",
        greatest(ceil(F.pow(1.25, ceil(log(1.25, size)))), size).alias("partition"),
        get_min_overlap(size).alias("needed"),
        explode(
            transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
        ).alias("hash"),
    )
    counts_df = lookup_join(hashes_df, hashes_df.groupBy("hash").count(), ["hash"])
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    length = col("partition") - get_min_overlap(col("partition")) + _MIN_HASH_MATCHES
    return (
        counts_df.withColumn("rank", rank)
        .where(col("rank") <= length)
        .select(hashes_df.columns)
    )


def _build_document_sketches(
    docs: DataFrame, signatures: DataFrame, width: int
) -> DataFrame:
    """Keep each document's hashes up to the highest cutoff among partitions that could fit in it."""
    partitions = (
        signatures.groupBy("partition").agg(F.max("hash"), F.min("needed")).collect()
    )
    hash_cutoff = lit(None)
    for max_hash, min_overlap in sorted(partition[1:] for partition in partitions):
        hash_cutoff = when(F.size("hashes") >= min_overlap, max_hash).otherwise(
            hash_cutoff
        )
    hashes = _build_shingles(col("text"), width, xxhash64).alias("hashes")
    hashed_df = docs.select(*key_columns(), hashes).withColumn("ceiling", hash_cutoff)
    # With an inner explode or a plain comparison, Spark would infer a filter on the array and
    # recompute all shingles to evaluate it.
    exploded_df = hashed_df.withColumn("hash", explode_outer("hashes"))
    is_within_cutoff = coalesce(col("hash") <= col("ceiling"), lit(False))
    return exploded_df.where(is_within_cutoff).select(*KEY, "hash")
