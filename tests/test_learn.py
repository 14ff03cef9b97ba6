"""Classifiers: held-out quality on questions created from 2020 on."""

import pyarrow.parquet as pq

from conftest import data_dir
from feedloom.operators import learn


def auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(l for _, l in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_tag_classifier_quality(spark):
    d = data_dir("sf0.01")
    qs = {q["question_id"]: q for q in pq.read_table(d + "/questions.parquet").to_pylist()}
    rows = learn.tag_classifier(spark, d).collect()
    labels = [int("dataframe" in qs[r.question_id]["tags"].split("|")) for r in rows]
    assert all(0 <= r.p <= 1 for r in rows)
    assert auc([r.p for r in rows], labels) >= 0.75


def test_answered_classifier_quality(spark):
    d = data_dir("sf0.01")
    qs = {q["question_id"]: q for q in pq.read_table(d + "/questions.parquet").to_pylist()}
    rows = learn.answered_classifier(spark, d).collect()
    labels = [int((qs[r.question_id]["answer_count"] or 0) > 0) for r in rows]
    assert auc([r.p for r in rows], labels) >= 0.68


def test_nothing_to_learn_from(spark, scratch):
    questions = spark.read.parquet(data_dir("sf0.001") + "/questions.parquet")
    questions.where("creation_date >= '2020-01-01'").write.parquet(scratch + "/new/questions.parquet")
    questions.limit(0).write.parquet(scratch + "/none/questions.parquet")
    for classifier in (learn.tag_classifier, learn.answered_classifier):
        assert {r.p for r in classifier(spark, scratch + "/new").collect()} == {0.5}
        assert classifier(spark, scratch + "/none").count() == 0
