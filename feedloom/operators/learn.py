"""Classifiers over questions, trained with Spark ML and saved for scoring later.

Both train on questions created before a cut-off date and score the ones created on or
after it; the fitted pipeline is saved to a folder so it can be reloaded to score new
questions without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.tags import split_tags
from feedloom.operators.tags import questions
from feedloom.session import new_work_dir

CUTOFF = "2020-01-01 00:00:00"
TEXT_FEATURES = 1 << 18


def _text_stages(prefix: str) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol=f"{prefix}_tok", pattern="[^\\p{L}\\p{N}_.#+-]+", minTokenLength=2),
        StopWordsRemover(inputCol=f"{prefix}_tok", outputCol=f"{prefix}_words"),
        HashingTF(inputCol=f"{prefix}_words", outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol=f"{prefix}_tf", outputCol=f"{prefix}_tfidf", minDocFreq=2),
    ]


def _split(q: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(CUTOFF).cast(q.schema["creation_date"].dataType)
    return q.where(F.col("creation_date") < cut), q.where(F.col("creation_date") >= cut)


def _fit_score(spark: SparkSession, q: DataFrame, stages: list, purpose: str) -> DataFrame:
    """The fitted stages' probability ``p`` for newer questions; one half where there are no older ones to learn from."""
    train, test = _split(q)
    if train.isEmpty():
        return test.select("question_id", F.lit(0.5).alias("p"))
    model = Pipeline(stages=stages).fit(train)
    path = new_work_dir(spark, purpose)
    model.save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select("question_id", vector_to_array("probability")[1].alias("p"))


def tag_classifier(spark: SparkSession, base_dir: str, tag: str = "dataframe") -> DataFrame:
    """Probability that a question carries ``tag``, learned from title and body only."""
    q = questions(spark, base_dir).where(F.col("tags").isNotNull()).select(
        "question_id", "creation_date",
        F.concat_ws(" ", "title", "title", "body").alias("text"),
        F.array_contains(split_tags(F.col("tags")), F.lit(tag)).cast("double").alias("label"),
    )
    stages = _text_stages("t") + [
        LogisticRegression(featuresCol="t_tfidf", labelCol="label", maxIter=50, regParam=0.02, elasticNetParam=0.0),
    ]
    return _fit_score(spark, q, stages, "tag_classifier")


def answered_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a question gets at least one answer, learned from its views,
    score, owner, length and tag count (never from answer or closing fields).

    Views carry most of the signal; hashed words of the text were tried and only added
    noise, so the model stays a small logistic regression over numeric features.
    """
    q = questions(spark, base_dir).select(
        "question_id", "creation_date",
        F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"),
        F.log1p(F.greatest(F.coalesce(F.col("view_count"), F.lit(0)), F.lit(0))).alias("log_views"),
        F.col("owner_user_id").isNull().cast("double").alias("no_owner"),
        F.log1p(F.length("body")).alias("log_body"),
        F.coalesce(F.size(split_tags(F.col("tags"))), F.lit(0)).cast("double").alias("n_tags"),
        (F.coalesce(F.col("answer_count"), F.lit(0)) > 0).cast("double").alias("label"),
    )
    stages = [
        VectorAssembler(inputCols=["log_views", "score", "no_owner", "log_body", "n_tags"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    return _fit_score(spark, q, stages, "answered_classifier")
