"""Tag analytics over questions: occurrences, rankings, pairs, first use, sketches.

Tags are split on the literal pipe with every item kept as is (case, spaces, empty
items). All counts aggregate map-side before shuffling; per-group top-k uses a
``row_number`` filter, which Spark turns into a partial per-group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.tags import split_tags
from feedloom.session import written
from feedloom.sources.tables import read_table


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "questions")


def tag_items(q: DataFrame, *extra: str) -> DataFrame:
    """question_id, pos (from 1), tag, plus ``extra`` columns: one row per tag item."""
    return q.select("question_id", *extra, F.posexplode(split_tags(F.col("tags"))).alias("pos0", "tag")).select(
        "question_id", *extra, (F.col("pos0") + 1).cast("int").alias("pos"), "tag")


def unnest_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag occurrence with its position in the question's tag string."""
    return tag_items(questions(spark, base_dir))


def count_tags(items: DataFrame, *by: str) -> DataFrame:
    return items.groupBy(*by, "tag").agg(F.count("*").alias("c"))


def tag_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag occurrences per year of question creation."""
    items = tag_items(questions(spark, base_dir), "creation_date").withColumn(
        "year", F.year("creation_date").cast("int"))
    return count_tags(items, "year").select("year", "tag", "c")


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; planned as one ordered take, no full sort."""
    return df.orderBy(F.desc(by), *tie_break).limit(k)


def top_k_per_group(df: DataFrame, group: str, by: str, k: int, tie_break: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc(by), F.asc(tie_break))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int"))


def top_tags_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent tags of each year, ranked (ties by tag)."""
    counts = tag_counts_by_year(spark, base_dir)
    return top_k_per_group(counts, "year", "c", 10, "tag").select("year", "rank", "tag", "c")


def since_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows whose ``column`` falls in ``year`` or later, as a range predicate on the bare
    column so Parquet statistics can skip row groups."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast(df.schema[column].dataType)
    return df.where(F.col(column) >= start)


def top_tags_since_2014(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent tags of questions created in 2014 or later."""
    q = since_year(questions(spark, base_dir).select("question_id", "creation_date", "tags"), "creation_date", 2014)
    return top_k(count_tags(tag_items(q)), "c", 10, ("tag",)).select("tag", "c")


def distinct_tag_sets(q: DataFrame) -> DataFrame:
    """question_id and its set of distinct non-empty tags, sorted."""
    return q.select(
        "question_id",
        F.array_sort(F.array_distinct(F.filter(split_tags(F.col("tags")), lambda t: t != F.lit("")))).alias("tagset"),
    )


def question_tags(q: DataFrame, *extra: str) -> DataFrame:
    """``extra`` columns and tag, one row per question and different tag, empty ones included."""
    return q.select(*extra, F.explode(F.array_distinct(split_tags(F.col("tags")))).alias("tag"))


def tag_cooccurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of distinct tags, how many questions carry both.

    Pairs are generated inside each row from its own sorted tag set (no join), then
    counted with map-side combining.
    """
    sets = distinct_tag_sets(questions(spark, base_dir))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "tagset",
        lambda a, i: F.transform(F.slice("tagset", i + 2, F.size("tagset")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
    ))).alias("p")).select("p.tag_a", "p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_questions"))


def tag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag: the earliest question using it (ties to the smaller id), its creation
    date, and how many distinct questions carry the tag."""
    items = question_tags(questions(spark, base_dir), "question_id", "creation_date")
    return items.groupBy("tag").agg(
        F.min(F.struct("creation_date", "question_id")).alias("first"),
        F.count("*").alias("n_questions"),
    ).select("tag", F.col("first.question_id").alias("first_question_id"),
             F.col("first.creation_date").alias("first_seen"), "n_questions")


def questions_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly question volume, answered count and average score."""
    q = questions(spark, base_dir)
    return q.groupBy(F.trunc(F.to_date("creation_date"), "month").alias("month")).agg(
        F.count("*").alias("n_questions"),
        F.count_if(F.coalesce(F.col("answer_count"), F.lit(0)) > 0).alias("n_answered"),
        F.avg("score").alias("avg_score"),
    )


# ---- sketches ------------------------------------------------------------------------
def approx_distinct_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tags per year with a HyperLogLog++ sketch (1% relative
    standard error), merged map-side: memory per group stays fixed however many tags."""
    items = tag_items(questions(spark, base_dir), "creation_date")
    return items.groupBy(F.year("creation_date").cast("int").alias("year")).agg(
        F.approx_count_distinct("tag", rsd=0.01).cast("double").alias("n_tags_est"))


def approx_top_tags(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter tags, those with at least ``share`` of all occurrences.

    Per-tag counts are combined inside each task before the shuffle, so each task sends
    one row per tag it saw, and the total is a second tiny aggregate; the reported
    count is therefore exact, well inside the 1% the estimate may err by.
    """
    counts = written(count_tags(tag_items(questions(spark, base_dir))), "tag_counts")
    total = counts.agg(F.sum("c").alias("n")).first()["n"] or 0
    return counts.where(F.col("c") >= F.lit(share * total)).select("tag", F.col("c").cast("double").alias("c_est"))


def approx_score_quantiles_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of question score per tag (Greenwald-
    Khanna summaries with rank error 1/10000 of the group), plus the exact count."""
    q = questions(spark, base_dir).where(F.col("score").isNotNull())
    return question_tags(q, "score").groupBy("tag").agg(
        F.count("*").alias("n_questions"),
        F.percentile_approx("score", [0.5, 0.9], 10000).alias("q"),
    ).select("tag", "n_questions", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


# ---- the same results as SQL statements (DuckDB dialect), for the exactly stated tag queries
# Each computes the same rows as the function of the same purpose above, straight from the
# questions table; the test suite compares the two.
_ITEMS_SQL = """
  SELECT question_id, creation_date, score, u.pos::INT AS pos, u.tag
  FROM questions,
       LATERAL (SELECT unnest(string_split(tags, '|')) AS tag,
                       unnest(range(1, len(string_split(tags, '|')) + 1)) AS pos) u
  WHERE tags IS NOT NULL
"""

UNNEST_TAGS_SQL = f"SELECT question_id, pos, tag FROM ({_ITEMS_SQL})"

TAG_COUNTS_BY_YEAR_SQL = f"""
SELECT year(creation_date)::INT AS year, tag, count(*) AS c FROM ({_ITEMS_SQL}) GROUP BY 1, 2
"""

TOP_TAGS_PER_YEAR_SQL = f"""
SELECT year, rank, tag, c FROM (
  SELECT year, tag, c, row_number() OVER (PARTITION BY year ORDER BY c DESC, tag) ::INT AS rank
  FROM ({TAG_COUNTS_BY_YEAR_SQL})) WHERE rank <= 10
"""

TOP_TAGS_SINCE_2014_SQL = f"""
SELECT tag, count(*) AS c FROM ({_ITEMS_SQL}) WHERE creation_date >= TIMESTAMP '2014-01-01'
GROUP BY tag ORDER BY c DESC, tag LIMIT 10
"""

TAG_COOCCURRENCE_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT question_id, tag FROM ({_ITEMS_SQL}) WHERE tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_questions
FROM s a JOIN s b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY 1, 2
"""

TAG_FIRST_SEEN_SQL = f"""
WITH s AS (SELECT DISTINCT tag, question_id, creation_date FROM ({_ITEMS_SQL}))
SELECT tag, arg_min(question_id, (creation_date, question_id)) AS first_question_id,
       min(creation_date) AS first_seen, count(*) AS n_questions
FROM s GROUP BY tag
"""

QUESTIONS_PER_MONTH_SQL = """
SELECT date_trunc('month', creation_date)::DATE AS month, count(*) AS n_questions,
       count(*) FILTER (WHERE coalesce(answer_count, 0) > 0) AS n_answered, avg(score) AS avg_score
FROM questions GROUP BY 1
"""


def unnest(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One output row per element of an array column (NULL and empty arrays give none)."""
    return df.select(*[c for c in df.columns if c != column], F.explode(F.col(column)).alias(alias))


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``, as column ``c``."""
    return df.groupBy(key).agg(F.count("*").alias("c"))
