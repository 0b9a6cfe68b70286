"""Quality rules: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.llm.statistics import where_computed, with_statistics

MIN_WORDS = 10
#: Highest percentage of words in runs of five that occur again.
MAX_REPEATED = 20

#: (name, numerator, denominator, lowest, highest, fewest words it applies to).
#: Ratios of short texts vary too much for some of the rules.
THRESHOLDS = (
    ("word length", "word_chars", "n_words", 2.0, 15.0, 10),
    ("symbols per word", "n_symbols", "n_words", 0.0, 0.1, 10),
    ("stop-word share", "n_stop_words", "n_words", 0.03, 1.0, 50),
    ("capitals per letter", "n_capitals", "word_chars", 0.0, 0.4, 10),
    ("repeated-line share", "n_dup_lines", "n_lines", 0.0, 0.5, 10),
)


def _within(statistics: str, thresholds: tuple) -> Column:
    """Whether a text meets every threshold that applies to it."""
    n_words = F.col(f"{statistics}.n_words")
    rules = (
        (n_words < fewest)
        | (F.col(f"{statistics}.{top}") / F.nullif(F.col(f"{statistics}.{bottom}"), F.lit(0))).between(lowest, highest)
        for _, top, bottom, lowest, highest, fewest in thresholds
    )
    return reduce(lambda a, b: a & b, rules)


def quality_verdicts(
    docs: DataFrame, thresholds: tuple = THRESHOLDS, text_column: str = "text", into: str = "verdict"
) -> DataFrame:
    """Add a struct ``into`` to every document: its statistics, ``base_failed`` and ``kept``.

    A text fails at once with fewer than ``MIN_WORDS`` words (so NULL and
    empty texts do), or when more than ``MAX_REPEATED`` percent of its words
    stand in repeated runs.  Otherwise ``thresholds`` decide.  Equal texts get
    equal verdicts.  A column of ``docs`` that is named ``into`` is replaced.
    """
    found = with_statistics(docs, text_column, into)
    n_words, repeated = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
    return found.withColumn(
        into, F.struct(f"{into}.*", failed.alias("base_failed"), (~failed & _within(into, thresholds)).alias("kept"))
    )


def passing_documents(docs: DataFrame) -> DataFrame:
    """Documents that meet the quality rules, with their own columns."""
    named = docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(docs.columns)})
    judged = quality_verdicts(named, text_column=f"c{docs.columns.index('text')}")
    return where_computed(judged, F.col("verdict.kept")).drop("verdict").toDF(*docs.columns)
