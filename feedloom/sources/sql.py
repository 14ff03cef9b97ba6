"""Loading the result of caller-given SQL as a DataFrame for further work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.tables import read_table


def read_query(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL over tables and views the session knows, and over the given ``tables``, which
    the text names in braces (``{name}``) and which leave no view behind. Values are bound as
    named parameters (``:name``), never spliced into the text. Catalyst plans the whole query,
    so filters and projections reach the scans."""
    return spark.sql(sql, args=args or {}, **tables)


# questions asked next to pull requests and their authors, month by month, from a given day on
MONTHLY_ACTIVITY_SQL = """
WITH asked AS (
    SELECT trunc(creation_date, 'MM') AS month, count(*) AS n_questions
    FROM {questions} WHERE creation_date >= :since GROUP BY 1
), pulled AS (
    SELECT trunc(created_at, 'MM') AS month, count(DISTINCT event_id) AS n_pr_events,
           count(DISTINCT payload.pull_request.user.id) AS n_pr_users
    FROM {events} WHERE event_type = 'PullRequestEvent' AND created_at >= :since GROUP BY 1
)
SELECT month, coalesce(n_questions, 0) AS n_questions, coalesce(n_pr_events, 0) AS n_pr_events,
       coalesce(n_pr_users, 0) AS n_pr_users
FROM asked FULL JOIN pulled USING (month)
"""


def sql_query_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly questions and pull requests since 2012, loaded through caller-given SQL over
    two tables with a bound parameter."""
    return read_query(spark, MONTHLY_ACTIVITY_SQL, {"since": "2012-01-01"},
                      questions=read_table(spark, base_dir, "questions"), events=read_table(spark, base_dir, "repo_events"))
