"""Automatic coding of verbatim adverse event terms.

A verbatim term seen in training gets its most frequently assigned coded term. Unseen terms are
classified by a weighted vote of their character n-grams, which tolerates typos and extra words.
The model is two lookup tables applied with joins, so it can be as large as the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    struct,
)

from trialframe.functions.text import normalise_wording
from trialframe.operators.skew import salted_join
from trialframe.sources.tables import write_table
from trialframe.workspace import checkpoint

NGRAM_LENGTHS = (4, 7)
# Added to every verbatim term, so that the prediction falls back to the most common coded term.
_FALLBACK_NGRAM = ""
# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class TermCoder:
    """Lookup tables of the top coded ``term`` and its ``share``, per verbatim term and n-gram."""

    wordings: DataFrame
    grams: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> TermCoder:
        """Fit the model on rows that have both ``aeterm`` and ``aedecod``."""
        term_counts = checkpoint(
            training_df.groupBy(normalise_wording("aeterm").alias("wording"), "aedecod")
            .count()
            .toDF("wording", "term", "n")
        )
        ngram_counts = (
            term_counts.select(
                explode(_extract_ngrams("wording")).alias("gram"), "term", "n"
            )
            .groupBy("gram", "term")
            .agg(F.sum("n").alias("n"))
        )
        return cls(
            _get_top_term(term_counts, "wording"), _get_top_term(ngram_counts, "gram")
        )

    def save(self, path: str) -> TermCoder:
        """Write the model to ``path`` and return a copy backed by the saved tables."""
        return TermCoder(
            write_table(self.wordings, f"{path}/wordings"),
            write_table(self.grams, f"{path}/grams"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermCoder:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/wordings"), spark.read.parquet(f"{path}/grams")
        )

    def suggest(self, events: DataFrame) -> DataFrame:
        """Add ``suggested_term`` and ``confidence`` (0 to 1), scoring each distinct term once."""
        normalised = events.withColumn("wording", normalise_wording("aeterm"))
        unseen = (
            normalised.select("wording")
            .distinct()
            .join(self.wordings, "wording", "left_anti")
        )
        predictions = self.wordings.unionByName(self._vote(checkpoint(unseen)))
        return salted_join(normalised, predictions, ["wording"]).select(
            *events.columns,
            col("term").alias("suggested_term"),
            coalesce("share", lit(0.0)).alias("confidence"),
        )

    def _vote(self, verbatim_terms: DataFrame) -> DataFrame:
        ngrams = verbatim_terms.select(
            "wording", explode(_extract_ngrams("wording")).alias("gram")
        )
        # Cube the share so that an n-gram specific to one term outweighs many ambiguous ones.
        vote_weight = ceil(_VOTE_SCALE * col("share") ** 3)
        votes = (
            salted_join(ngrams, self.grams, ["gram"], "inner")
            .groupBy("wording", "term")
            .agg(F.sum(vote_weight).alias("n"))
        )
        return _get_top_term(votes, "wording", doubt=_VOTE_SCALE)


def _get_top_term(counts: DataFrame, key: str, doubt: int = 1) -> DataFrame:
    """Return the term with the highest ``n`` per key, and its share of the total.

    ``doubt`` is a smoothing constant added to the denominator, which lowers the share when
    counts are small.
    """
    return counts.groupBy(key).agg(
        F.min(struct(-col("n"), "term")).term.alias("term"),
        (F.max("n") / (F.sum("n") + doubt)).alias("share"),
    )


def _extract_ngrams(text_col: str) -> Column:
    padded = concat(lit(" "), text_col, lit(" "))
    ngram_arrays = [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS
    ]
    return array_distinct(concat(array(lit(_FALLBACK_NGRAM)), *ngram_arrays))
