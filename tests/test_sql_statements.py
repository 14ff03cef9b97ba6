"""Queries with an exact SQL statement, compared with DuckDB over the same tables."""

import math

import duckdb
import pytest

from conftest import data_dir
from feedloom.operators import events, feed_quality, tags

CASES = [
    (tags.unnest_tags, tags.UNNEST_TAGS_SQL),
    (tags.tag_counts_by_year, tags.TAG_COUNTS_BY_YEAR_SQL),
    (tags.top_tags_per_year, tags.TOP_TAGS_PER_YEAR_SQL),
    (tags.top_tags_since_2014, tags.TOP_TAGS_SINCE_2014_SQL),
    (tags.tag_cooccurrence_pairs, tags.TAG_COOCCURRENCE_PAIRS_SQL),
    (tags.tag_first_seen, tags.TAG_FIRST_SEEN_SQL),
    (tags.questions_per_month, tags.QUESTIONS_PER_MONTH_SQL),
    (events.event_dedup, events.EVENT_DEDUP_SQL),
    (events.first_pr_user_urls, events.FIRST_PR_USER_URLS_SQL),
    (events.nested_event_flatten, events.NESTED_EVENT_FLATTEN_SQL),
    (events.pr_users_by_repo, events.PR_USERS_BY_REPO_SQL),
    (events.repo_event_type_counts, events.REPO_EVENT_TYPE_COUNTS_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.pr_merge_rate_by_language, events.PR_MERGE_RATE_BY_LANGUAGE_SQL),
    (events.top_repos_by_pr_events, events.TOP_REPOS_BY_PR_EVENTS_SQL),
    (events.actor_sessions, events.ACTOR_SESSIONS_SQL),
    (feed_quality.duplicate_load_requests, feed_quality.DUPLICATE_LOAD_REQUESTS_SQL),
    (feed_quality.late_file_deliveries, feed_quality.LATE_FILE_DELIVERIES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _duck(d, sql):
    con = duckdb.connect()
    for t in ("questions", "repo_events", "load_requests", "feed_files", "feeds"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, d).collect()), key=repr)
    exp = sorted((tuple(_norm(v) for v in r) for r in _duck(d, sql)), key=repr)
    assert got == exp
