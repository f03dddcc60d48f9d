"""Logistic regression document classifier based on style and word-stem features."""

from math import log, prod
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, xxhash64

from macroloom.llm.arrays import span_hashes
from macroloom.llm.documents import encode_documents
from macroloom.llm.texts import Texts, Words, byte_lookup_table, map_texts
from macroloom.storage.workspace import staged_briefly

# Maps each defect type to a SQL condition on the label columns.
DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}

_LETTERS = byte_lookup_table([*ascii_lowercase.encode(), *range(128, 256)])
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CLASS_OF_BYTE = sum(
    (i + 1) * byte_lookup_table(chars.encode()) for i, chars in enumerate(_BYTE_CLASSES)
)
_STEM_BYTES = np.array([[4], [5], [6], [8], [64]])
_KEYWORDS_PER_DEFECT = 128
_DENSITY_SCALE = 150
_L2_PENALTY = 0.05
# Priors: 1 in 100 stems is predictive of a defect, and the base rate has a pseudocount of 2 texts.
_INFORMATIVE_PRIOR_ODDS = 0.01
_PRIOR_TEXTS = 2


class StemVocabulary(NamedTuple):
    """Hashes of all stems in the training examples.

    Each keyword in ``cues`` has its own feature; ``pooled`` stems share one feature per defect.

    ``evidence`` holds log odds indexed by defect, view and pooled stem, with a trailing 0 for any
    other stem. View 0 uses all examples; views 1 and 2 are leave-one-out estimates that exclude one
    negative and one positive example, respectively.
    """

    cues: list[int]
    pooled: pd.Index
    evidence: np.ndarray


class QualityClassifier(NamedTuple):
    """Stem vocabulary, plus weights and base log odds for each defect in ``DEFECT_CONDITIONS``."""

    stems: StemVocabulary
    weights: dict[str, np.ndarray]
    base_log_odds: dict[str, float]

    def log_odds(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return the predicted log odds for each text, keyed by defect."""
        features = _extract_features(texts, self.stems)
        return {defect: features @ weights for defect, weights in self.weights.items()}


def fit_classifier(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 10_000
) -> QualityClassifier:
    """Train a classifier on the binary (0 or 1) ``quality`` and ``toxic`` columns of ``labels``.

    At most ``max_labels`` labelled ids are sampled by hash, and only their features and stem counts
    are collected to the driver. A null label is ignored for its defect; if an id has conflicting
    labels, the defect takes precedence. Identical texts are deduplicated. With no labels, the
    classifier predicts no defects.
    """
    label_aggs = [
        F.max(expr(cond).cast("int")).alias(defect)
        for defect, cond in DEFECT_CONDITIONS.items()
    ]
    targets_df = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .dropna(how="all", subset=list(DEFECT_CONDITIONS))
    )
    sampled_df = targets_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled_df = encode_documents(docs).join(broadcast(sampled_df), "doc_id")
    per_id_df = labelled_df.groupBy("doc_id", *DEFECT_CONDITIONS).agg(
        F.min("text").alias("text")
    )
    deduped_df = per_id_df.groupBy("text").agg(
        *(F.max(defect).alias(defect) for defect in DEFECT_CONDITIONS)
    )
    with staged_briefly(deduped_df, "examples") as examples_df:
        vocab = _build_stem_vocabulary(examples_df)

        def featurize_batch(batch: pa.RecordBatch, texts: Texts) -> dict:
            # Use leave-one-out log odds to prevent target leakage through an example's rare stems.
            views = [
                batch[defect].fill_null(-1).to_numpy() + 1
                for defect in DEFECT_CONDITIONS
            ]
            features = list(_extract_features(texts, vocab, views))
            return {name: batch[name] for name in DEFECT_CONDITIONS} | {"row": features}

        schema = ", ".join(
            [*(f"{defect} int" for defect in DEFECT_CONDITIONS), "row array<float>"]
        )
        feature_table = map_texts(examples_df, featurize_batch, schema).toArrow()
    empty_features = _extract_features(Texts([b""]), vocab)
    weights, base_log_odds = {}, {}
    for defect in DEFECT_CONDITIONS:
        train_table = feature_table.filter(feature_table[defect].is_valid())
        features = (
            pc.list_flatten(train_table["row"])
            .to_numpy()
            .reshape(-1, empty_features.shape[1])
        )
        # Add an empty text as a synthetic negative example, so the default is to predict no defect.
        targets = np.append(train_table[defect].to_numpy(), 0)
        weights[defect] = _fit_logistic_regression(
            np.vstack([features, empty_features]), targets
        )
        base_log_odds[defect] = log(
            (targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)
        )
    vocab = vocab._replace(evidence=vocab.evidence[:, :1].copy())
    return QualityClassifier(vocab, weights, base_log_odds)


def _extract_stem_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each stem. Stems are lowercase byte prefixes of words."""
    words = Words(texts.lower(), _LETTERS)
    ends = np.minimum(words.starts + _STEM_BYTES, words.ends)
    is_distinct = np.diff(ends, axis=0, prepend=0) > 0
    hashes = span_hashes(words.texts.bytes, words.starts, ends)
    return (
        np.broadcast_to(words.text_numbers(), ends.shape)[is_distinct],
        hashes[is_distinct],
    )


def _build_stem_vocabulary(examples: DataFrame) -> StemVocabulary:
    """Select each defect's top statistically significant stems as keywords, and pool the rest."""
    aggs = [(defect, func) for defect in DEFECT_CONDITIONS for func in ("sum", "count")]
    agg_names = ["_".join(agg) for agg in aggs]

    def count_terms(batch: pa.RecordBatch, texts: Texts) -> dict:
        pairs = pa.table(dict(zip(("text", "term"), _extract_stem_hashes(texts))))
        text_idx, term = (
            pairs.group_by(pairs.column_names, use_threads=False).aggregate([]).columns
        )
        labelled = pa.table(
            {"term": term}
            | {defect: pc.take(batch[defect], text_idx) for defect in DEFECT_CONDITIONS}
        )
        counts = labelled.group_by("term", use_threads=False).aggregate(aggs)
        return {name: counts[name].combine_chunks() for name in counts.column_names}

    partial_counts_df = map_texts(
        examples, count_terms, ", ".join(f"{n} long" for n in ("term", *agg_names))
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in agg_names)
    )
    counts = counts_df.toArrow().sort_by("term")
    terms = counts["term"].to_numpy()
    is_keyword = np.zeros(len(terms), bool)
    score_threshold = log(max(len(terms), 1))
    evidence = np.zeros((len(DEFECT_CONDITIONS), 3, len(terms)), np.float32)
    for defect, base_rate, views in zip(
        DEFECT_CONDITIONS, examples.agg(*map(avg, DEFECT_CONDITIONS)).first(), evidence
    ):
        if base_rate and base_rate < 1:
            positives = counts[f"{defect}_sum"].fill_null(0).to_numpy()
            negatives = counts[f"{defect}_count"].to_numpy() - positives
            score = _log_likelihood_ratio(positives, negatives, base_rate)
            top_idx = np.argsort(-score, kind="stable")[:_KEYWORDS_PER_DEFECT]
            is_keyword[top_idx[score[top_idx] > score_threshold]] = True
            views[0] = _shrunk_log_odds(positives, negatives, base_rate)
            views[1] = _shrunk_log_odds(
                positives, np.maximum(negatives - 1, 0), base_rate
            )
            views[2] = _shrunk_log_odds(
                np.maximum(positives - 1, 0), negatives, base_rate
            )
    evidence = np.pad(evidence[:, :, ~is_keyword], [(0, 0), (0, 0), (0, 1)])
    return StemVocabulary(
        terms[is_keyword].tolist(), pd.Index(terms[~is_keyword]), evidence
    )


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed rate vs. ``base_rate``, or 0 if not above."""
    total = np.maximum(positives + negatives, 1)
    ratio = positives * np.log(np.maximum(positives, 1) / (total * base_rate))
    ratio += negatives * np.log(np.maximum(negatives, 1) / (total * (1 - base_rate)))
    return np.where(positives > total * base_rate, ratio, 0)


def _shrunk_log_odds(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each stem's smoothed log odds ratio, weighted by the probability it is informative."""
    odds = (positives + _PRIOR_TEXTS * base_rate) / (
        negatives + _PRIOR_TEXTS * (1 - base_rate)
    )
    noise_odds = (
        np.exp(-_log_likelihood_ratio(positives, negatives, base_rate))
        / _INFORMATIVE_PRIOR_ODDS
    )
    return np.log(odds * (1 - base_rate) / base_rate) / (1 + noise_odds)


def _extract_features(
    texts: Texts, vocab: StemVocabulary, views: list[np.ndarray] | None = None
) -> np.ndarray:
    """Build one row per text: keyword densities, pooled log odds density, style and an intercept.

    ``views`` selects the ``vocab.evidence`` view for each defect and text, and defaults to view 0.
    """
    (text_idx, terms), keywords = _extract_stem_hashes(texts), vocab.cues
    keyword_idx = (
        pc.index_in(terms, pa.array(keywords, pa.int64()))
        .fill_null(len(keywords))
        .to_numpy()
    )
    shape = len(texts.sizes), len(keywords) + 1
    counts = np.bincount(
        text_idx * shape[1] + keyword_idx, minlength=prod(shape)
    ).reshape(shape)
    scale = _DENSITY_SCALE / (counts.sum(axis=1, keepdims=True) + 1)
    # Density rises steeply, then saturates: one hit in a long text may be noise, but many are not.
    density = np.tanh(scale * counts[:, :-1])
    pooled_idx = vocab.pooled.get_indexer(terms)
    pooled = np.empty((shape[0], len(DEFECT_CONDITIONS)))
    for defect_idx, evidence in enumerate(vocab.evidence):
        view = views[defect_idx][text_idx] if views else 0
        pooled[:, defect_idx] = np.bincount(
            text_idx, evidence[view, pooled_idx], shape[0]
        )
    columns = [
        2 * density,
        scale * pooled,
        _extract_style_features(texts),
        np.ones((shape[0], 1)),
    ]
    return np.hstack(columns, dtype=np.float32)


def _extract_style_features(texts: Texts) -> np.ndarray:
    """Return sqrt-scaled rates of each byte class, short words, and repeated words and bigrams."""
    words, num_texts = Words(texts), len(texts.sizes)
    text_idx = words.text_numbers()
    hashes = words.hashes()
    classes = _CLASS_OF_BYTE.astype(np.uint8).take(texts.bytes)
    classes[texts.bounds[1:] - 1] = 0
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == i + 1), texts.bounds))
        for i in range(len(_BYTE_CLASSES))
    ]
    is_same_text = text_idx[1:] == text_idx[:-1]
    bigrams = span_hashes(hashes, slice(-2), slice(2, None)) >> 24 & (1 << 40) - 1
    bigrams = np.sort((text_idx[1:] << 40 | bigrams)[is_same_text])
    feature_hits = (
        text_idx[words.ends - words.starts <= 3],
        text_idx[1:][is_same_text & (hashes[1:] == hashes[:-1])],
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40,
    )
    counts = np.column_stack(
        [
            *class_counts,
            *(np.bincount(hits, minlength=num_texts) for hits in feature_hits),
        ]
    )
    # Smooth the denominator so that very short texts do not produce extreme rates.
    return np.sqrt(np.minimum(counts / (words.sizes[:, None] + 5), 4))


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with a small L2 penalty, using damped Newton steps."""
    features, weights = features.astype(float), np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(len(weights))
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _L2_PENALTY * weights
        )
        weights += step / max(np.abs(step).max() / 2, 1)
        if np.abs(step).max() < 1e-4:
            break
    return weights
