"""Cleaning a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of the other tables, and returns the documents that go on;
the last one returns their tokens as well. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import byte_pairs, decontamination, near_dup, personal_data, toxicity
from feedloom.llm.storage import saved
from feedloom.session import broadcast_if_small
from feedloom.sources.tables import read_table


#: benchmark items of fewer words are everyday phrases and no evidence of a leak
LEAST_ITEM_WORDS = 5


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, ``row_key``, by which stages decide about rows.
    It is the id where that is unique. Other rows, if there are any, are written with new
    numbers below all ids."""
    ids = docs.groupBy(F.col("doc_id").alias("odd")).agg(F.count("*").alias("n")).where("n > 1 or odd is null").select("odd")
    ids = saved(ids, "pipeline")
    if ids.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    ids = broadcast_if_small(ids)
    same = F.col("doc_id").eqNullSafe(F.col("odd"))
    least = F.lit(docs.agg(F.min("doc_id")).first()[0] or 0)
    odd = saved(docs.join(ids, same, "left_semi").withColumn("row_key", least - 1 - F.monotonically_increasing_id()), "pipeline")
    return docs.join(ids, same, "left_anti").withColumn("row_key", F.col("doc_id")).union(odd)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The keyed documents without the rejected keys, with the columns of documents."""
    gone = broadcast_if_small(saved(rejected.select(F.col("row_key").alias("gone")), "pipeline"))
    return docs.join(gone, F.col("row_key") == F.col("gone"), "left_anti").drop("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = _keyed(docs)
    return _without(rows, toxicity.toxicity_scores(rows, model, id_col="row_key").where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all documents without words,
    which belong to no group."""
    rows = _keyed(docs)
    return _without(rows, near_dup.near_duplicates(rows, id_col="row_key").where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or hold a whole
    item of five to nine words."""
    rows = _keyed(docs)
    found = decontamination.contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col="row_key", least_words=LEAST_ITEM_WORDS)
    return _without(rows, found.where("n_hit > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    spans = personal_data.personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("of"), "text_hash", "spans").dropDuplicates(["of", "text_hash"])
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("text_hash"))
    found = rows.join(broadcast_if_small(saved(spans, "pipeline")), same, "left").select(
        "row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(personal_data.redacted(F.col("row.text"), F.col("spans"))).alias("redacted"))
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select([new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = byte_pairs.encode(docs, byte_pairs.default_ranks(), decoded=True)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each stage's result is written to
    the cluster's shared folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
