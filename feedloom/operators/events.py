"""Repository activity: deduplication, nested-field queries, counts and sessions.

Events may be delivered more than once as identical rows; every count here is per
distinct ``event_id``. Nested fields are selected by path, which Parquet prunes to the
leaves read and filters on directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.tags import top_k
from feedloom.session import new_work_dir
from feedloom.sources.tables import read_table

# the repository whose pull-request authors the first-URLs query lists by default
DEFAULT_REPOSITORY = "https://code.example.net/ledgerworks/ledger-core"

PR_USER_ID = "payload.pull_request.user.id"
PR_USER_URL = "payload.pull_request.user.url"


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repo_events")


def dedup_events(df: DataFrame, *columns: str) -> DataFrame:
    """One row per event_id with the given columns (copies are identical rows) and
    n_copies. The aggregate is combined map-side, so repeats collapse before the shuffle."""
    cols = columns or tuple(c for c in df.columns if c != "event_id")
    return df.groupBy("event_id").agg(
        *[F.any_value(F.col(c)).alias(c.replace(".", "_")) for c in cols],
        F.count("*").alias("n_copies"),
    )


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated events as a table; one row per event with its copy count."""
    dedup = dedup_events(events(spark, base_dir))
    path = new_work_dir(spark, "events_dedup")
    dedup.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("event_id", "event_type", "created_at", "n_copies")


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    return df.where(predicate)


def project_field(df: DataFrame, path: str) -> DataFrame:
    """Select one nested leaf by path; the column takes the leaf's name."""
    return df.select(F.col(path).alias(path.rsplit(".", 1)[-1]))


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).distinct()


def first_sorted(df: DataFrame, column: str, n: int = 3) -> DataFrame:
    """The first ``n`` values ascending (NULL first), as one ordered take."""
    return df.orderBy(F.asc_nulls_first(column)).limit(n)


def first_pr_user_urls(spark: SparkSession, base_dir: str, repository: str = DEFAULT_REPOSITORY,
                       min_user_id: int = 500) -> DataFrame:
    """The first three distinct pull-request author URLs of one repository, among
    authors with id above ``min_user_id``."""
    df = filter_rows(events(spark, base_dir),
                     (F.col(PR_USER_ID) > F.lit(min_user_id)) & (F.col("repository.url") == F.lit(repository)))
    urls = distinct_values(project_field(df, PR_USER_URL).withColumnRenamed("url", "url"), "url")
    return first_sorted(urls, "url", 3)


def nested_event_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat row per event: ids, type, time, actor, repository and pull-request fields."""
    flat = dedup_events(events(spark, base_dir), "event_type", "created_at", "actor.id", "repository.url",
                        "payload.pull_request.number", PR_USER_ID, PR_USER_URL, "payload.pull_request.merged")
    return flat.select(
        "event_id", "event_type", "created_at",
        F.col("actor_id"), F.col("repository_url").alias("repo_url"),
        F.col("payload_pull_request_number").alias("pr_number"),
        F.col("payload_pull_request_user_id").alias("pr_user_id"),
        F.col("payload_pull_request_user_url").alias("pr_user_url"),
        F.col("payload_pull_request_merged").alias("pr_merged"),
    )


def pr_users_by_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository: pull-request events and distinct pull-request authors."""
    df = events(spark, base_dir).where(F.col(PR_USER_ID).isNotNull())
    return df.groupBy(F.col("repository.url").alias("repo_url")).agg(
        F.count_distinct("event_id").alias("n_pr_events"),
        F.count_distinct(PR_USER_ID).alias("n_users"),
    )


def approx_pr_users_by_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct pull-request authors per repository with a HyperLogLog sketch of
    2**14 buckets per repository (0.8% relative standard error), sparse while it holds few."""
    df = events(spark, base_dir).where(F.col(PR_USER_ID).isNotNull())
    return df.groupBy(F.col("repository.url").alias("repo_url")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(PR_USER_ID, 14)).cast("double").alias("n_users_est"))


def repo_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per repository and event type."""
    df = events(spark, base_dir).select("event_id", "event_type", F.col("repository.url").alias("repo_url"))
    return df.distinct().groupBy("repo_url", "event_type").agg(F.count("*").alias("n_events"))


def late_event_report(spark: SparkSession, base_dir: str, max_delay: str = "1 hour") -> DataFrame:
    """Events that reached the archive more than ``max_delay`` after they happened."""
    df = events(spark, base_dir).select("event_id", "created_at", "received_at").distinct()
    return df.where(F.col("received_at") > F.col("created_at") + F.expr(f"INTERVAL {max_delay}")).select(
        "event_id", F.timestamp_diff("SECOND", F.col("created_at"), F.col("received_at")).cast("long").alias("delay_seconds"))


def pr_merge_rate_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of closed pull requests that were merged, per repository language."""
    df = events(spark, base_dir).where(
        (F.col("event_type") == F.lit("PullRequestEvent"))
        & (F.col("payload.action") == F.lit("closed"))
        & F.col("payload.pull_request").isNotNull()
    ).select("event_id", F.col("repository.language").alias("language"),
             F.col("payload.pull_request.merged").alias("merged")).distinct()
    return df.groupBy("language").agg(
        F.count("*").alias("n_closed"), F.count_if(F.col("merged")).alias("n_merged"),
    ).withColumn("merge_rate", F.col("n_merged") / F.col("n_closed"))


def top_repos_by_pr_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten repositories with the most pull-request events (ties by url)."""
    df = events(spark, base_dir).where(
        (F.col("event_type") == F.lit("PullRequestEvent")) & F.col("repository.url").isNotNull()
    ).select("event_id", F.col("repository.url").alias("repo_url")).distinct()
    counts = df.groupBy("repo_url").agg(F.count("*").alias("n_pr_events"))
    return top_k(counts, "n_pr_events", 10, ("repo_url",))


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """Split each key's events into sessions: a new session starts at a key's first
    event and after every gap longer than ``gap_minutes``.

    Runs in two levels so that a key holding a large share of all events is never
    sorted by one task: sessions are first cut inside (key, day) slices in parallel,
    then consecutive slice sessions of a key are merged when the gap between them is
    short enough; the second level sees one row per slice session, not per event.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    day = df.withColumn("_day", F.to_date(F.col(ts)))
    w1 = Window.partitionBy(key, "_day").orderBy(ts)
    cut = day.withColumn("_new", F.coalesce(F.col(ts) > F.lag(ts).over(w1) + gap, F.lit(True)).cast("int"))
    cut = cut.withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    parts = cut.groupBy(key, "_day", "_sid").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count("*").alias("n_events"))
    w2 = Window.partitionBy(key).orderBy("session_start")
    merged = parts.withColumn(
        "_new", F.coalesce(F.col("session_start") > F.lag("session_end").over(w2) + gap, F.lit(True)).cast("int"))
    merged = merged.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy(key, "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").cast("long").alias("n_events")).drop("_sid")


def actor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each actor's activity split into sessions separated by more than 30 idle minutes."""
    df = events(spark, base_dir).where(F.col("actor.id").isNotNull()).select(
        "event_id", F.col("actor.id").alias("actor_id"), "created_at").distinct()
    return sessionize(df, "actor_id", "created_at", 30).select("actor_id", "session_start", "session_end", "n_events")


# ---- the same results as SQL statements (DuckDB dialect), for the exactly stated event queries
# Each computes the same rows as the function of the same purpose above, straight from the
# repo_events table; the test suite compares the two.
EVENT_DEDUP_SQL = """
SELECT event_id, any_value(event_type) AS event_type, any_value(created_at) AS created_at,
       count(*) AS n_copies
FROM repo_events GROUP BY event_id
"""

FIRST_PR_USER_URLS_SQL = """
SELECT DISTINCT payload.pull_request.user.url AS url FROM repo_events
WHERE payload.pull_request.user.id > 500
  AND repository.url = 'https://code.example.net/ledgerworks/ledger-core'
ORDER BY url NULLS FIRST LIMIT 3
"""

NESTED_EVENT_FLATTEN_SQL = """
SELECT DISTINCT event_id, event_type, created_at, actor.id AS actor_id, repository.url AS repo_url,
       payload.pull_request.number AS pr_number, payload.pull_request.user.id AS pr_user_id,
       payload.pull_request.user.url AS pr_user_url, payload.pull_request.merged AS pr_merged
FROM repo_events
"""

PR_USERS_BY_REPO_SQL = """
SELECT repository.url AS repo_url, count(DISTINCT event_id) AS n_pr_events,
       count(DISTINCT payload.pull_request.user.id) AS n_users
FROM repo_events WHERE payload.pull_request.user.id IS NOT NULL GROUP BY 1
"""

REPO_EVENT_TYPE_COUNTS_SQL = """
SELECT repository.url AS repo_url, event_type, count(DISTINCT event_id) AS n_events
FROM repo_events GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = """
SELECT DISTINCT event_id, date_diff('second', created_at, received_at) AS delay_seconds
FROM repo_events WHERE received_at > created_at + INTERVAL 1 HOUR
"""

PR_MERGE_RATE_BY_LANGUAGE_SQL = """
WITH e AS (SELECT DISTINCT event_id, repository.language AS language, payload.pull_request.merged AS merged
           FROM repo_events
           WHERE event_type = 'PullRequestEvent' AND payload.action = 'closed'
             AND payload.pull_request IS NOT NULL)
SELECT language, count(*) AS n_closed, count(*) FILTER (WHERE merged) AS n_merged,
       count(*) FILTER (WHERE merged) / count(*) AS merge_rate
FROM e GROUP BY language
"""

TOP_REPOS_BY_PR_EVENTS_SQL = """
SELECT repository.url AS repo_url, count(DISTINCT event_id) AS n_pr_events FROM repo_events
WHERE event_type = 'PullRequestEvent' AND repository.url IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

ACTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, actor.id AS actor_id, created_at FROM repo_events
           WHERE actor.id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY actor_id ORDER BY created_at, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY actor_id ORDER BY created_at, event_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_events
FROM s GROUP BY actor_id, sid
"""
