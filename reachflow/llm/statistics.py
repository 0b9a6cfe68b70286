"""Statistics of whole texts as Spark column expressions, without user functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

#: Frequent short words of English, Spanish, French and German.
STOP_WORDS = (
    "the of to and in is that for it was on with he be by at are this from or an have "
    "de la que el en y a los se del las un por con no una su para es al lo como "
    "le les des et du une dans qui au pour pas sur ne est par il elle "
    "der die und den von zu das mit sich dem nicht ein eine als auch ist im für"
).split()


def _repeated_words(starts: Column) -> Column:
    """Words in the windows that begin at the sorted ``starts``, each counted once."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, start: F.struct(
            (start + WINDOW_WORDS).alias("end"),
            (done["total"] + F.least(F.lit(WINDOW_WORDS), start + WINDOW_WORDS - done["end"])).alias("total"),
        ),
        lambda done: done["total"],
    )


def with_statistics(docs: DataFrame, text_column: str, into: str) -> DataFrame:
    """Add a struct ``into`` with counts over each whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those equal to an earlier one),
    ``n_repeat_words`` (words in runs of five that occur again in the text),
    ``n_stop_words`` and ``n_capitals``.  NULL counts as an empty text; all
    are then 0.  No other column's name may begin with ``into``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    part = lambda name: F.col(f"{into}_{name}")
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    later = lambda array, by: F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))
    joined = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    # Runs of words are told apart by 64-bit hashes: in a text of a million
    # words, two different runs are taken for equal in 1 of 30 million texts.
    steps = {
        "words": F.array_remove(F.split(text, SPACE + "+"), ""),
        "lines": lines,
        "marks": F.transform(part("words"), lambda word: F.xxhash64(word)),
        "twos": joined(part("marks"), later(part("marks"), 1)),
        "fours": joined(part("twos"), later(part("twos"), 2)),
        "fives": joined(part("fours"), later(part("marks"), 4)),
        "runs": F.slice(part("fives"), 1, F.greatest(F.size(part("words")) - (WINDOW_WORDS - 1), F.lit(0))),
        # Places of the runs in the order of their hashes, only where one occurs again.
        "places": F.when(
            F.size(F.array_distinct(part("runs"))) < F.size(part("runs")),
            F.sort_array(F.transform(part("runs"), lambda run, i: F.struct(run.alias("run"), i.alias("place")))),
        ),
        "again": F.transform(
            F.filter(
                part("places"),
                lambda x, i: (F.get(part("places"), i - 1)["run"] == x["run"])
                | (F.get(part("places"), i + 1)["run"] == x["run"]),
            ),
            lambda x: x["place"],
        ),
    }
    for name, step in steps.items():
        docs = docs.withColumn(f"{into}_{name}", step)
    counts = {
        "n_words": F.size(part("words")),
        "word_chars": F.length(F.array_join(part("words"), "")),
        "n_symbols": without(SYMBOLS + "+"),
        "n_lines": F.size(part("lines")),
        "n_dup_lines": F.size(part("lines")) - F.size(F.array_distinct(part("lines"))),
        "n_repeat_words": F.coalesce(_repeated_words(F.sort_array(part("again"))), F.lit(0)),
        "n_stop_words": F.size(F.filter(part("words"), lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_capitals": without(r"\p{Lu}+"),
    }
    counted = F.struct(*(value.cast("bigint").alias(name) for name, value in counts.items()))
    return docs.withColumn(into, counted).drop(*(f"{into}_{name}" for name in steps))


def where_computed(docs: DataFrame, condition: Column) -> DataFrame:
    """Rows that meet a condition on computed statistics.

    Spark moves filters below projections and would then repeat every step of
    the statistics inside the filter.  It leaves a filter in place that needs
    a row number, which is otherwise unused here.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("_row") >= 0)).drop("_row")
