"""Score document quality from text and source site using empirical Bayes.

Defect rates are beta-distributed: host rates around the corpus rate, and path rates around their
host's rate. The dispersion at both levels is estimated from all documents. A site's posterior rate
is then used as the prior for its documents and updated with the classifier's evidence. Priors are
leave-one-out, so the only document on a site falls back to the corpus rate.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    zeroifnull,
)

from macroloom.llm.classifier import DEFECT_CONDITIONS, QualityClassifier
from macroloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    encode_documents,
    key_columns,
    wrap_rows_with_key,
)
from macroloom.llm.texts import Texts, map_texts
from macroloom.operators.skew import broadcast_if_small, lookup_join, size_aware_join
from macroloom.storage.workspace import stage_as_parquet

_SITE_LEVELS = ["host", "path"]
# Intraclass correlation bounds: a prior's effective sample size is one to a million documents.
_MIN_CORRELATION, _MAX_CORRELATION = 1e-6, 0.5


def parse_site(url: Column | str) -> dict[str, Column]:
    """Parse a URL column into the ``host`` and ``path`` (top-level directory) arguments."""
    host = lower(try_parse_url(url, lit("HOST")))
    top_dir = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return {"host": regexp_replace(host, r"^(www|m)\.", ""), "path": top_dir}


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    *,
    host: Column | str = "source",
    path: Column | str = "lang",
    max_risk: float = 0.5,
) -> DataFrame:
    """Compute the posterior ``junk`` and ``toxic`` probabilities for each row.

    Also returns ``KEY``, ``doc_id``, ``host``, ``path``, the site rates ``junk_prior`` and
    ``toxic_prior``, and ``kept``, which is true if neither probability exceeds ``max_risk``. Null
    and empty texts are never kept. Null hosts or paths are grouped under ''. Every row is scored
    and counts towards its site, even with a null or duplicate id. Other columns are ignored.
    """

    def classify_batch(batch: pa.RecordBatch, texts: Texts) -> dict:
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", *KEY, *_SITE_LEVELS)
        }
        return (
            passthrough_cols | {"blank": texts.sizes == 0} | classifier.log_odds(texts)
        )

    schema = f"{KEY_SCHEMA}, doc_id long, host string, path string, blank boolean"
    schema += "".join(f", {defect} double" for defect in DEFECT_CONDITIONS)
    encoded_docs = encode_documents(docs, *key_columns(), *_site_columns(host, path))
    classified = stage_as_parquet(
        map_texts(encoded_docs, classify_batch, schema), "evidence"
    )
    site_totals = stage_as_parquet(_aggregate_site_totals(classified), "sites")
    prior_params = _estimate_corpus_priors(site_totals)
    score_cols, is_kept = {}, ~col("blank")
    for defect in DEFECT_CONDITIONS:
        prior = lit(prior_params[f"corpus_{defect}"])
        for level in _SITE_LEVELS:
            prior_weight = 1 / prior_params[f"{level}_{defect}"] - 1
            leave_one_out_sum = col(f"{level}_{defect}") - _sigmoid(col(defect))
            prior = (leave_one_out_sum + prior_weight * prior) / (
                col(f"{level}_rows") - 1 + prior_weight
            )
        log_likelihood_ratio = col(defect) - classifier.base_log_odds[defect]
        score_cols |= {
            f"{defect}_prior": prior,
            defect: _sigmoid(_logit(prior) + log_likelihood_ratio),
        }
        is_kept &= score_cols[defect] <= max_risk
    output_cols = [
        column.alias(name) for name, column in (score_cols | {"kept": is_kept}).items()
    ]
    return size_aware_join(classified, site_totals, _SITE_LEVELS).select(
        *KEY, "doc_id", *_SITE_LEVELS, *output_cols
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    *,
    host: Column | str = "source",
    path: Column | str = "lang",
    max_risk: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``score_quality``, preserving duplicates and all columns."""
    scores = score_quality(docs, classifier, host=host, path=path, max_risk=max_risk)
    rejected_keys = stage_as_parquet(
        scores.where(~col("kept")).select(*KEY, *_SITE_LEVELS).distinct(), "rejected"
    )
    keyed_docs = wrap_rows_with_key(docs, *_site_columns(host, path))
    return keyed_docs.join(
        broadcast_if_small(rejected_keys), rejected_keys.columns, "left_anti"
    ).select("row.*")


def _site_columns(*columns: Column | str) -> list[Column]:
    return [
        concat_ws("", column).alias(level)
        for level, column in zip(_SITE_LEVELS, columns)
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))


def _aggregate_site_totals(classified: DataFrame) -> DataFrame:
    """Return one row per path, with row counts and expected defect counts for it and its host."""
    expected_defects = [
        F.sum(_sigmoid(col(defect))).alias(f"path_{defect}")
        for defect in DEFECT_CONDITIONS
    ]
    path_totals = classified.groupBy(_SITE_LEVELS).agg(
        count("*").alias("path_rows"), *expected_defects
    )
    host_aggs = [
        F.sum(f"path_{name}").alias(f"host_{name}")
        for name in ("rows", *DEFECT_CONDITIONS)
    ]
    return lookup_join(
        path_totals, path_totals.groupBy("host").agg(*host_aggs), ["host"]
    )


def _estimate_corpus_priors(site_totals: DataFrame) -> dict[str, float]:
    """Estimate each defect's corpus rate and its intraclass correlation for hosts and paths."""
    corpus_aggs = [
        zeroifnull(F.sum(f"path_{name}")) for name in ("rows", *DEFECT_CONDITIONS)
    ]
    n_rows, *defect_totals = site_totals.agg(*corpus_aggs).first()
    rates = {
        f"corpus_{defect}": total / max(n_rows, 1)
        for defect, total in zip(DEFECT_CONDITIONS, defect_totals)
    }
    correlation_aggs = []
    for defect in DEFECT_CONDITIONS:
        host_rate = col(f"host_{defect}") / col("host_rows")
        correlation_aggs += [
            _intraclass_correlation(
                "host", defect, lit(rates[f"corpus_{defect}"]), lit(n_rows)
            ),
            _intraclass_correlation("path", defect, host_rate, col("host_rows")),
        ]
    return rates | site_totals.agg(*correlation_aggs).first().asDict()


def _intraclass_correlation(
    level: str, defect: str, parent_rate: Column, parent_rows: Column
) -> Column:
    """Estimate overdispersion of site rates around the parent rate with Kleinman's moment method.

    The input has one row per path, so each host's term is apportioned across its paths.
    """
    n_rows = col(f"{level}_rows")
    path_weight = col("path_rows") / col(f"{level}_rows")
    expected_variation = parent_rate * (1 - parent_rate) * (1 - n_rows / parent_rows)
    observed_variation = n_rows * (col(f"{level}_{defect}") / n_rows - parent_rate) ** 2
    excess_variation = F.sum(path_weight * (observed_variation - expected_variation))
    correlation = try_divide(
        excess_variation, F.sum(path_weight * expected_variation * (n_rows - 1))
    )
    clipped = least(greatest(correlation, lit(_MIN_CORRELATION)), lit(_MAX_CORRELATION))
    return clipped.alias(f"{level}_{defect}")
