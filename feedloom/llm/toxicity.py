"""Toxicity scores by weak supervision.

Voters look for insults in a text: fixed word lists by theme, lists of word beginnings learned
from labelled texts, and patterns such as shouting. A generative model explains how the voters
agree and disagree over all texts by a hidden class, estimating every voter's accuracy and
which voters depend on one another. Its posteriors, corrected by the known labels of texts
with the same votes, are the labels of a linear classifier over the single words and
beginnings, which gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.folds import held_out, training_labels
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table

#: insults by theme, in English, German, French and Spanish
THEMES = {
    "stupidity": "idiot idiots idiotic stupid stupidity moron moronic dumb dumbass imbecile dimwit fool dumm dummkopf imbécile débile estúpido imbécil tonto",
    "worthlessness": "worthless loser losers pathetic useless failure garbage trash wertlos versager minable perdedor inútil basura",
    "disgust": "disgusting filthy vile scum vermin repulsive sickening abschaum widerlich dégoûtant ordure asqueroso escoria",
    "ridicule": "clown clowns freak freaks creep weirdo laughable lächerlich bouffon payaso ridículo",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit shitty arschloch scheiße connard merde salaud cabrón mierda puta",
    "threats": "strangle behead lynch murder erwürgen étrangler estrangular",
}
#: learned word beginnings have so many letters and are dealt to so many voters
STEM_LETTERS, LEARNED_LISTS = range(3, 9), 4
#: labelled texts that beginnings are learned from, and texts the classifier is fitted on, about
LABELLED_ROWS, FITTED_ROWS = 20_000, 50_000
#: a learned beginning must occur in this share of the toxic texts, and mostly in these
LEAST_SHARE, LEAST_PRECISION = 0.03, 0.7
LEARNED_STEMS = 200
#: the label model's posterior counts as much as the labels of so many texts with the same votes
POSTERIOR_TEXTS = 5

_FIXED = {name: words.split() for name, words in THEMES.items()}


@dataclass
class ToxicityModel:
    """What the voters look for and the fitted classifier. ``lists`` holds fixed words and, for
    voters named learned, word beginnings. ``vote_accuracy`` holds, per
    voter, how often it fires on toxic and on other texts; ``dependent`` the groups of
    voters that the label model treats jointly."""

    lists: dict[str, list[str]]
    classifier: LogisticRegressionModel | None
    vote_accuracy: dict[str, tuple[float, float]]
    dependent: list[list[str]]


def learned_stems(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Word beginnings typical of texts labelled toxic, none of which begins another or a fixed word. Near
    copies, recognised by their smallest word hashes, count once, so that a copied text
    does not make its own words look typical."""
    tokens = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    texts = docs.join(broadcast_if_small(labels), "id").select("label", tokens.alias("tokens"))
    sketch = F.slice(F.sort_array(F.transform("tokens", lambda t: F.xxhash64(t))), 1, 2)
    texts = saved(texts.withColumn("sketch", sketch).dropDuplicates(["sketch"]).select("label", "tokens"), "toxicity")
    n_toxic = texts.agg(F.sum("label")).first()[0] or 0
    stems = F.array_distinct(F.flatten(F.array(*[
        F.transform(F.filter("tokens", lambda t: F.length(t) >= n), lambda t: F.left(t, F.lit(n))) for n in STEM_LETTERS])))
    found = (texts.select("label", F.explode(stems).alias("stem"))
             .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= max(3, LEAST_SHARE * n_toxic)) & (F.col("toxic") >= LEAST_PRECISION * F.col("n"))))
    best: list[str] = []
    for r in found.orderBy(F.length("stem"), F.desc("toxic"), "stem").toLocalIterator():
        fixed = any(w.startswith(r["stem"]) for words in _FIXED.values() for w in words)
        if len(best) < LEARNED_STEMS and not fixed and not r["stem"].startswith(tuple(best)):
            best.append(r["stem"])
    return best


def _pattern(lists: dict[str, list[str]]) -> str:
    """One expression for all listed words and beginnings, branching on the first letter."""
    letters: dict[str, set[str]] = {}
    for name, entries in lists.items():
        for e in entries:
            letters.setdefault(e[0], set()).add(e[1:] + ("" if name.startswith("learned") else r"(?!\p{L})"))
    return r"(?<!\p{L})(?:" + "|".join(f"{a}(?:{'|'.join(sorted(rest))})" for a, rest in sorted(letters.items())) + ")"


def _evidence(docs: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    """What the voters need of each text: the listed entries in it and two patterns."""
    upper = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    return docs.select(
        "id", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_pattern(lists)), F.lit(0))).alias("words"),
        (upper > 0.5 * F.length("text")).alias("shouting"), F.col("text").rlike(r"(?i)\byou(?:'re| are) (?:a |an |such |so )").alias("address"))


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Posterior of the hidden class for each row of distinct ``votes`` (0 or 1 per voter).

    ``counts`` are the texts of each row whose class is hidden, ``known`` (two rows: other,
    toxic) those whose class is given. Both weigh the same in total, as agreement alone
    can't tell what voters mean that never fire together, such as those of different languages.
    A first fit takes the voters as independent given the class. Voters that still
    correlate within a class are then joined, and the second fit estimates the joint rates
    of each such group. Returns the posteriors, the rates of each vote given the class (two
    rows: other, toxic) and the groups.
    """
    n_voters = votes.shape[1]
    known = known * max(1.0, counts.sum() / max(1.0, known.sum()))
    groups = [[v] for v in range(n_voters)]
    posterior = np.where(votes.any(axis=1), 0.9, 0.01)
    for attempt in range(2):
        codes = [votes[:, g] @ (1 << np.arange(len(g))) for g in groups]
        for _ in range(200):
            weight = known + np.stack([counts * (1 - posterior), counts * posterior])
            prior = (weight[1].sum() + 0.1) / (weight.sum() + 1)
            odds = np.full(len(votes), np.log(prior / (1 - prior)))
            for g, code in zip(groups, codes, strict=True):
                table = np.stack([np.bincount(code, w, 1 << len(g)) for w in weight]) + 0.1
                table /= table.sum(axis=1, keepdims=True)
                odds += np.log(table[1] / table[0])[code]
            before, posterior = posterior, 1 / (1 + np.exp(-odds))
            if np.abs(before - posterior).max() < 1e-6:
                break
        weight = known + np.stack([counts * (1 - posterior), counts * posterior]) + 1e-9
        rates = weight @ votes / weight.sum(axis=1, keepdims=True)
        if attempt == 0:
            root = list(range(n_voters))
            for w, rate in zip(weight, rates, strict=True):
                centred = votes - rate
                spread = np.sqrt((w @ centred**2) / w.sum()) + 1e-6
                correlation = (centred * w[:, None]).T @ centred / w.sum() / np.outer(spread, spread)
                for a, b in np.argwhere(np.triu(np.abs(correlation) > 0.3, 1)):
                    joined = [v for v in range(n_voters) if root[v] in (root[a], root[b])]
                    if w.sum() > 50 and len(joined) <= 4:
                        for v in joined:
                            root[v] = min(joined)
            groups = [[v for v in range(n_voters) if root[v] == r] for r in sorted(set(root))]
    return posterior, rates, groups


def with_known(posterior: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Posteriors of rows of votes, corrected by the ``known`` texts (two rows: other, toxic) that
    have the same votes."""
    return (known[1] + POSTERIOR_TEXTS * posterior) / (known.sum(axis=0) + POSTERIOR_TEXTS)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 target: str = "toxic") -> ToxicityModel:
    """Fit voters, label model and classifier. ``labels`` (id and 0/1 ``target``) of
    ids that are not held out serve to learn beginnings and as known classes of the label
    model, which sees the votes on all texts. Without any text that a voter fires on, the classifier is
    None and every score is 0."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = saved(training_labels(labels, target, LABELLED_ROWS, id_col), "toxicity")
    learned = learned_stems(source, known)
    lists = {**_FIXED, **{f"learned {k + 1}": learned[k::LEARNED_LISTS] for k in range(LEARNED_LISTS) if learned[k::LEARNED_LISTS]}}
    seen = saved(_evidence(source, lists), "toxicity")

    fires = [F.arrays_overlap("words", F.array(*map(F.lit, ws))).cast("int") for ws in lists.values()]
    fires += [(F.size("words") > 2).cast("int"), (F.col("address") & (F.size("words") > 0)).cast("int"), F.col("shouting").cast("int")]
    names = [*lists, "several insults", "addressed insult", "shouting"]
    voted = seen.withColumn("votes", F.array(*fires))
    # at most 2 ** voters rows, whatever the number of texts
    table = (voted.join(broadcast_if_small(known), "id", "left").groupBy("votes").agg(
        F.count_if(F.col("label").isNull()).alias("hidden"), F.count_if(F.col("label") == 0).alias("other"),
        F.count_if(F.col("label") == 1).alias("toxic")).collect())
    if not any(sum(r["votes"]) for r in table):
        return ToxicityModel(lists, None, {}, [])
    hidden, *given = np.array([r[1:] for r in table], dtype=float).T
    posterior, rates, groups = label_model(np.array([r["votes"] for r in table]), hidden, np.stack(given))
    posterior = with_known(posterior, np.stack(given))

    believed = docs.sparkSession.createDataFrame([(r["votes"], float(p)) for r, p in zip(table, posterior, strict=True)], "votes array<int>, toxic double")
    every = max(1, int(hidden.sum() + sum(map(np.sum, given))) // FITTED_ROWS)
    sample = voted.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).join(F.broadcast(believed), "votes")
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight")))).alias("y")
    rows = _vectors(sample, lists).select("features", both).select("features", "y.*").where("weight > 0")
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(rows)
    return ToxicityModel(lists, classifier, {n: (float(b), float(a)) for n, a, b in zip(names, *rates, strict=True)},
                         [[names[v] for v in g] for g in groups if len(g) > 1])


def _vectors(evidence: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    words = sorted({w for entries in lists.values() for w in entries})
    return CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features").transform(evidence)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1: one row per input row with the id and ``score``. Null
    and empty texts score as texts without insults."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if model.classifier is None:
        return source.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    scored = model.classifier.transform(_vectors(_evidence(source, model.lists), model.lists))
    return scored.select(F.col("id").alias(id_col), vector_to_array("probability")[1].alias("score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold its label belongs to."""
    docs = read_table(spark, base_dir, "documents")
    scores = toxicity_scores(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
