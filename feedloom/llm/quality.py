"""Text quality by a sparse ensemble of rules over statistics.

Shallow trees are grown on labelled texts, each path from a root becomes a conjunctive rule,
and a logistic regression with lasso penalty keeps few of the rules. These are compiled into
one Spark column, so scoring needs no model object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import words
from feedloom.llm.folds import held_out, training_labels
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

STATISTICS = ["words", "word_bytes", "upper", "digits", "symbols", "lines", "line_words", "distinct", "bare", "stops"]
#: labelled texts the rules are learned from, about
FITTED_ROWS = 50_000
TREES, DEPTH, LASSO = 20, 3, 0.002

Rule = tuple[tuple[str, str, float], ...]

_byte = np.arange(256)
_CLASSES = {
    "upper": (_byte >= 65) & (_byte <= 90),
    "digits": (_byte >= 48) & (_byte <= 57),
    "symbols": np.isin(_byte, np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", dtype=np.uint8)),
    "lines": _byte == 10,
}
_ALPHANUMERIC = ~words.NOT_ALPHANUMERIC
_STOPS = np.isin(_byte, np.frombuffer(b".!?", dtype=np.uint8))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in words.parts(b, "text")):
        text = words.Words(part.column("text"), words.WHITE_SPACE)
        size, n = np.maximum(np.diff(text.offsets), 1), np.diff(text.bounds)

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        out = {name: per_text(table[text.data], text.offsets) / size for name, table in _CLASSES.items()}
        letters = np.concatenate([[0], np.cumsum(_ALPHANUMERIC[text.data])])
        many = np.maximum(n, 1)
        out |= {
            "words": n, "word_bytes": per_text(text.ends - text.starts, text.bounds) / many,
            "line_words": n / (1 + out["lines"] * size),
            "distinct": np.array([len(np.unique(text.hashes[a:b])) for a, b in zip(text.bounds[:-1], text.bounds[1:], strict=True)]) / many,
            "bare": per_text(letters[text.ends] == letters[text.starts], text.bounds) / many,
            "stops": per_text(_STOPS[text.data[text.ends - 1]] if len(text.ends) else np.zeros(0), text.bounds) / many,
        }
        yield pa.RecordBatch.from_arrays([part.column("id"), *[pa.array(out[s].astype(np.float64)) for s in STATISTICS]], names=["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every whole text: the number of words and their mean bytes; shares of
    upper-case letters, digits, symbols and line breaks among the bytes; words a line; shares
    of distinct words, of words without letter or digit, and of words that end a sentence.
    All are 0 for null and empty texts, but for ``line_words``, which then is 0 as well."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure, f"id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))
    return rows.withColumnRenamed("id", id_col)


def holds(rule: Rule) -> Column:
    """The rule as a condition on the statistics."""
    return reduce(lambda a, b: a & b, [F.col(s) <= t if sign == "<=" else F.col(s) > t for s, sign, t in rule])


def _paths(node, above: Rule = ()) -> Iterator[Rule]:
    """The rules that lead from the root to each node below it."""
    if above:
        yield above
    if node.subtreeDepth():
        split = node.split()
        name, at = STATISTICS[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), (*above, (name, "<=", at)))
        yield from _paths(node.rightChild(), (*above, (name, ">", at)))


def fit_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", target: str = "quality") -> tuple[float, dict[Rule, float]]:
    """Learn weighted rules from the labels of ids that are not held out. Returns the
    intercept and the weight of each rule kept. With one class only, there are no rules and
    the intercept alone gives that class; without labels it is 0."""
    known = training_labels(labels, target, FITTED_ROWS, id_col)
    rows = saved(statistics.withColumnRenamed(id_col, "id").join(broadcast_if_small(saved(known, "quality")), "id"), "quality")
    shares = rows.agg(F.avg("label")).first()[0]
    if shares is None or shares in (0.0, 1.0):
        return (0.0 if shares is None else 5.0 if shares else -5.0), {}
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=3).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())})
    if not rules:
        return float(np.log(shares / (1 - shares))), {}
    flags = rows.select("label", *[holds(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    assembled = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(assembled)
    return float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}


def rule_score(intercept: float, rules: dict[Rule, float]) -> Column:
    """The rules compiled into one column: the probability of the label 1."""
    total = reduce(lambda a, b: a + b, [F.when(holds(r), w).otherwise(0.0) for r, w in rules.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with the fold its label belongs to."""
    statistics = saved(text_statistics(read_table(spark, base_dir, "documents")), "quality")
    score = rule_score(*fit_rules(statistics, read_table(spark, base_dir, "labels")))
    return statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
