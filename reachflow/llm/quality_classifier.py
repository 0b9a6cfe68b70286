"""Quality classifier: a sparse ensemble of rules learnt from labelled documents.

A random forest proposes rules: every path from a root to a node is a
conjunction of thresholds on text statistics.  Lasso logistic regression keeps
the few that matter and weighs them.  The result is a Spark column expression
over the statistics, which one pass over each text gives.
"""

from __future__ import annotations

import logging
import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachflow.llm.scratch import stored
from reachflow.llm.statistics import STOP_WORDS
from reachflow.llm.words import word_marks, word_runs
from reachflow.session import bound_batches, ship_package

#: Labelled rows that the classifier is fitted on at most, picked by a hash of their ids.
MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002
#: Words of the runs that count as repeated where they occur again in a text.
RUN_WORDS = 5
#: Tasks of each fitting step: the labelled rows are a few MB, and fitting passes over them about a hundred times.
FIT_TASKS = 4

#: Numbers that rules may test.
FEATURES = (
    "log_words", "word_length", "symbols", "repeated_words", "repeated_lines", "stop_words", "capitals", "line_words"
)

_STOP_WORDS = np.sort(word_marks(" ".join(STOP_WORDS).encode()))
_SYMBOLS, _CAPITALS, _SPACE = b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t\n\v\f\r"
#: Bytes that continue a character begun before them.
_CONTINUED = bytes(range(0x80, 0xC0))


def _repeated_words(marks: np.ndarray) -> int:
    """Words in runs that occur again in the text, each counted once."""
    runs = word_runs(marks, RUN_WORDS)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    return np.count_nonzero(np.convolve(np.isin(runs, again), np.ones(RUN_WORDS)))


def text_features(text: bytes | None) -> tuple[float, ...]:
    """``FEATURES`` of a whole text in UTF-8; all are 0 for a text without words."""
    marks = word_marks(text)
    if not len(marks):
        return (0.0,) * len(FEATURES)
    count, without = len(marks), lambda kind: len(text.translate(None, kind))
    characters = without(_SPACE + _CONTINUED)
    lines = [line for line in text.split(b"\n") if line.strip()]
    stops = _STOP_WORDS[_STOP_WORDS.searchsorted(marks) % len(_STOP_WORDS)] == marks
    return (
        math.log1p(count),
        characters / count,
        (len(text) - without(_SYMBOLS)) / count,
        _repeated_words(marks) / count,
        1 - len(set(lines)) / len(lines),
        np.count_nonzero(stops) / count,
        (len(text) - without(_CAPITALS)) / characters,
        count / len(lines),
    )


def _features(text_column: str) -> Column:
    """The tested numbers as a struct, from one pass over each text."""
    kind = pa.struct([(name, pa.float64()) for name in FEATURES])

    @arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(texts: pa.Array) -> pa.Array:
        rows = (dict(zip(FEATURES, text_features(text.as_py()), strict=True)) for text in texts)
        return pa.array(rows, kind)

    # Spark repeats deterministic functions in every filter and rule above them.
    return features.asNondeterministic()(F.col(text_column).cast("binary"))


log = logging.getLogger(__name__)

#: Far more than the weights take to converge.
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests: (feature, whether it is above, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def holds(self, features: str) -> Column:
        tests = (F.col(f"{features}.{f}") > t if above else F.col(f"{features}.{f}") <= t for f, above, t in self.tests)
        return reduce(lambda a, b: a & b, tests).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` compiles them into one expression."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, features: str) -> Column:
        total = reduce(lambda a, b: a + b, (rule.holds(features) * w for rule, w in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node, from the printed form of a forest."""
    rules, path = {}, []
    for line in description.splitlines():
        if test := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path[len(test[1]) - 4 :] = [(FEATURES[int(test[2])], test[3] == ">", float(test[4]))]
            rules[Rule(tuple(sorted(set(path))))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> RuleEnsemble:
    """Learn from ``labels`` (id, ``quality`` 0 or 1) what good texts have in common.

    Uses at most ``MAX_LABELLED`` labelled rows.  NULL labels are ignored.
    With labels of one kind only the score is constant, near that kind; with
    none it is 0.5.
    """
    picked = (
        labels.where(F.col(id_column).isNotNull() & F.col("quality").isin(0, 1))
        .select(F.col(id_column).alias("id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ship_package(docs.sparkSession)
    known = texts.join(F.broadcast(picked), "id").select("label", _features("text").alias("x"))
    rows = stored(known).coalesce(FIT_TASKS)
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, count):
        share = (good + 0.5) / (count + 1)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("label", "x.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(math.log(good / (count - good)), ())
    flags = rows.select("label", *(rule.holds("x").alias(f"r{i}") for i, rule in enumerate(rules)))
    fires = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=MAX_ITERATIONS, tol=1e-4).fit(fires)
    if lasso.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("the rules' weights have not converged after %d iterations", MAX_ITERATIONS)
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(lasso.intercept, tuple((rule, w) for rule, w in weights if w))


def with_quality(docs: DataFrame, model: RuleEnsemble, text_column: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct ``into`` with ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    NULL counts as an empty text.  Equal texts get equal scores.  A column of
    ``docs`` that is named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    found = docs.withColumn(into, _features(text_column)).withColumn(into, F.struct(model.score(into).alias("score")))
    return found.withColumn(into, F.col(into).withField("predicted", (F.col(f"{into}.score") >= 0.5).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier accepts, with their own columns."""
    bound_batches(docs.sparkSession)
    model = fit_rules(docs, labels)
    named = docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(docs.columns)})
    scored = with_quality(named, model, text_column=f"c{docs.columns.index('text')}")
    return scored.where("quality.predicted = 1").drop("quality").toDF(*docs.columns)
