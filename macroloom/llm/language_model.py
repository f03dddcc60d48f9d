"""Score documents by pseudo-likelihood: how well each word is predicted from its context.

A network predicts a word's token from its context window, and words that share a token split its
probability by corpus frequency, as in a class-based model (Brown et al. 1992). Counts are stored
in a table with one row per distinct word, so the vocabulary is unbounded. Training uses every word:
each task trains a replica on its own partition, and Spark averages the replicas after each pass.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from macroloom.llm.arrays import offsets
from macroloom.llm.documents import encode_documents
from macroloom.llm.network import NetworkShape, WindowNetwork
from macroloom.llm.texts import (
    Batches,
    Texts,
    Words,
    coalesce_batches,
    map_texts,
    iter_text_batches,
)
from macroloom.storage.workspace import stage_as_parquet

_STEP_WORDS = 4096
_COMBINE_BYTES = 32 << 20


class Predictor(NamedTuple):
    """The model state shipped to tasks. Its size depends on ``shape``: under 1 MB by default.

    The first quarter of the tokens are hash buckets keyed by a word's first and last letters. The
    rest represent the most frequent ``words``, stored as hashes. ``uses`` holds each token's count.
    """

    shape: NetworkShape
    words: np.ndarray
    uses: np.ndarray
    weights: np.ndarray

    def examples(
        self, words: Words, hashes: np.ndarray, masked_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of context windows and target tokens for the masked words."""
        ranks = pc.index_in(hashes, pa.array(self.words)).fill_null(-1).to_numpy()
        tokens = np.where(
            ranks < 0,
            _assign_word_buckets(words, self.shape),
            ranks + self.shape.tokens // 4,
        )
        radius = self.shape.reach
        positions = np.arange(len(words)) + radius * (words.text_numbers() + 1)
        padded = np.full(len(words) + radius * len(words.bounds), self.shape.tokens)
        padded[positions] = tokens
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)
        for start in range(0, len(masked_indices), _STEP_WORDS):
            idx = masked_indices[start : start + _STEP_WORDS]
            yield padded.take(
                context_offsets[:, None] + positions.take(idx)
            ).T, tokens.take(idx)


class LanguageModel(NamedTuple):
    """A ``predictor`` and a ``counts`` table of each ``word`` hash and its frequency, ``uses``."""

    predictor: Predictor
    counts: DataFrame


def train_language_model(
    docs: DataFrame, *, shape: NetworkShape = NetworkShape(), passes: int = 2
) -> LanguageModel:
    """Train on all texts. The ``passes`` mask disjoint sets of words, so each is predicted once.

    Words are split on whitespace and ASCII-lowercased. Null and empty texts are ignored, and
    duplicate rows count once per occurrence. A corpus with no words yields a uniform model. The
    weights depend on the input partitioning but are not affected by task retries.
    """
    texts = encode_documents(docs).select("text")
    counts = stage_as_parquet(_count_words(texts, shape), "word-counts")
    predictor = _build_unigram_predictor(counts, shape)
    for pass_idx in range(passes):
        predictor = predictor._replace(
            weights=_train_one_pass(texts, predictor, pass_idx, passes)
        )
    return LanguageModel(predictor, counts.select("word", "uses"))


def score_documents(
    docs: DataFrame, model: LanguageModel, *, broadcast_words: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for each row.

    ``log_likelihood`` sums the natural log of each word's probability given its context window;
    ``perplexity`` is the exponential of the negative mean. Unseen words get a count of one. Null
    and empty texts have a log-likelihood of 0 and a null perplexity. Rows are scored independently,
    even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.

    Counts for up to ``broadcast_words`` of the most frequent words are broadcast to avoid shuffling
    those words. The remaining counts are looked up with a join, so the limit doesn't affect scores.
    """
    predictor = model.predictor
    is_common = _is_common(model.counts, broadcast_words)
    common_counts = model.counts.where(is_common).toArrow()
    # A pandas Series reuses its index's hash table across batches.
    count_lookup = pd.Series(
        common_counts["uses"].to_numpy(), common_counts["word"].to_numpy()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(count_lookup)

    def score_batch(batch: pa.RecordBatch, texts: Texts) -> dict:
        words = Words(texts.lower())
        network = WindowNetwork(predictor.shape, predictor.weights)
        hashes = words.hashes()
        log_probs = [
            network.log_probabilities(windows, targets)
            - np.log(predictor.uses[targets])
            for windows, targets in predictor.examples(
                words, hashes, np.arange(len(words))
            )
        ]
        freq = broadcast_counts.value.reindex(hashes, fill_value=0).to_numpy()
        scores = np.concatenate([[], *log_probs]) + np.log(np.maximum(freq, 1))
        is_rare = freq == 0
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.sizes,
            "partial": np.bincount(words.text_numbers(), scores, len(batch)),
            "rare": pa.ListArray.from_arrays(
                offsets(is_rare)[words.bounds], hashes[is_rare]
            ),
        }

    schema = "doc_id long, n_words long, partial double, rare array<long>"
    scored = map_texts(encode_documents(docs), score_batch, schema)
    staged = stage_as_parquet(
        scored.withColumn("row", monotonically_increasing_id()), "partial-scores"
    )
    rare_words = staged.select("row", explode("rare").alias("word"))
    rare_counts = rare_words.join(
        model.counts.where(~is_common & (col("uses") > 1)), "word"
    )
    rare_scores = rare_counts.groupBy("row").agg(F.sum(log("uses")).alias("rest"))
    log_likelihood = col("partial") + zeroifnull("rest")
    return staged.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, "n_words")).alias("perplexity"),
    )


def _is_common(counts: DataFrame, max_words: int) -> Column:
    """Build a filter on ``uses`` at the lowest power of two that keeps at most ``max_words``."""
    total_words = 0
    for bits, n_words in sorted(
        counts.groupBy(length(F.bin("uses"))).count().collect()
    )[::-1]:
        total_words += n_words
        if total_words > max_words:
            return col("uses") >= 1 << bits
    return lit(True)


def _assign_word_buckets(words: Words, shape: NetworkShape) -> np.ndarray:
    """Bucket words by their first two bytes and last byte, which hint at language and punctuation."""
    data, last = words.texts.bytes, words.ends - 1
    prefix = (
        data[words.starts].astype(np.int64) << 8
        | data[np.minimum(words.starts + 1, last)]
    )
    return ((prefix << 8 | data[last]) * 0x9E3779B1 >> 16) % (shape.tokens // 4)


def _count_words(texts: DataFrame, shape: NetworkShape) -> DataFrame:
    """Return ``bucket`` and ``uses`` per distinct ``word``, pre-aggregating before the shuffle."""

    def extract_words(batches: Batches) -> Batches:
        for _, batch_texts in iter_text_batches(batches):
            words = Words(batch_texts.lower())
            yield pa.record_batch(
                {"word": words.hashes(), "bucket": _assign_word_buckets(words, shape)}
            )

    def count_words(batches: Batches) -> Batches:
        for batch in coalesce_batches(extract_words(batches), _COMBINE_BYTES):
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_words, "word long, bucket long, count_all long"
    )
    agg_exprs = F.min("bucket").alias("bucket"), F.sum("count_all").alias("uses")
    return partial_counts.groupBy("word").agg(*agg_exprs)


def _build_unigram_predictor(counts: DataFrame, shape: NetworkShape) -> Predictor:
    """Build a unigram predictor with dedicated tokens for the most frequent words."""
    num_buckets = shape.tokens // 4
    totals = np.zeros(shape.tokens, np.int64)
    top_words = counts.orderBy(desc("uses"), "word").take(shape.tokens - num_buckets)
    for bucket, count in counts.groupBy("bucket").sum("uses").collect():
        totals[bucket] = count
    for token, (_, bucket, count) in enumerate(top_words, num_buckets):
        totals[token] = count
        totals[bucket] -= count
    hashes = np.array([row.word for row in top_words], np.int64)
    return Predictor(
        shape, hashes, np.maximum(totals, 1), shape.initial_weights(totals)
    )


def _train_one_pass(
    texts: DataFrame, predictor: Predictor, pass_idx: int, passes: int
) -> np.ndarray:
    """Train one replica per partition and average their weights, weighted by training examples."""

    def train_partition(batches: Batches) -> Batches:
        network = WindowNetwork(predictor.shape, predictor.weights)
        seen = 0
        rng = np.random.default_rng(pass_idx)
        for _, batch_texts in iter_text_batches(batches):
            words = Words(batch_texts.lower())
            masked_indices = rng.permutation(np.arange(pass_idx, len(words), passes))
            for windows, targets in predictor.examples(
                words, words.hashes(), masked_indices
            ):
                network.learn(windows, targets)
            seen += len(masked_indices)
        if seen:
            slots = np.arange(len(network.weights), dtype=np.int32)
            columns = {
                "slot": slots,
                "weight": network.weights,
                "seen": np.full(len(slots), seen),
            }
            yield pa.record_batch(columns)

    replicas = texts.mapInArrow(train_partition, "slot int, weight float, seen long")
    weighted_mean = F.sum(col("weight").cast("double") * col("seen")) / F.sum("seen")
    averaged = replicas.groupBy("slot").agg(weighted_mean.alias("weight")).toArrow()
    weights = predictor.weights.copy()
    weights[averaged["slot"].to_numpy()] = averaged["weight"].to_numpy()
    return weights
