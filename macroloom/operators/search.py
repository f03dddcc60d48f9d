"""Multi-pattern substring search implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    length,
    lit,
    position,
    sequence,
    substr,
)

from macroloom.operators.skew import lookup_join


def match_substrings(
    df: DataFrame, text_col: str, search_terms: DataFrame
) -> DataFrame:
    """Return each row once per search term contained in its ``text_col``.

    ``search_terms`` must have exactly one column. Each text is exploded into character n-grams for
    every distinct term length, and the n-grams are joined to the terms. The cost scales with the
    sum of the two input sizes rather than their product.
    """
    (term_col,) = search_terms.columns
    term_lengths = search_terms.agg(collect_set(length(term_col))).scalar()
    ngram_length = col("_width")
    # Use a fixed partition count, since input size is a poor predictor of the exploded size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ngrams = (
        df.repartition(num_partitions, *df.columns)
        .withColumn("_widths", term_lengths)
        .withColumn("_width", explode_outer("_widths"))
        .where(ngram_length.between(1, length(text_col)))
        .withColumn(
            "_start", explode(sequence(lit(1), length(text_col) - ngram_length + 1))
        )
        .withColumn(term_col, substr(text_col, "_start", ngram_length))
    )
    first_occurrences = ngrams.where(position(term_col, text_col) == col("_start"))
    return lookup_join(
        first_occurrences.select(*df.columns, term_col),
        search_terms,
        [term_col],
        "left_semi",
    )
