"""The corpus pipeline's stages on a few documents made up here, also with null and repeated ids."""

import random

import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijkl") for _ in range(pick.randrange(3, 9))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


@pytest.fixture
def benchmark(spark, scratch):
    items = [("a", prose(1, 30)), ("b", prose(2, 9)), ("c", prose(3, 1)), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_contaminated_rows_go_by_themselves(spark, benchmark):
    clean = [(None, prose(10, 50)), (7, prose(11, 50) + " " + prose(3, 1)), (7, prose(12, 50)), (8, ""), (None, None)]
    leaks = [(None, prose(13, 20) + " " + prose(1, 30)), (7, f"{prose(14, 20)} {prose(2, 9)} {prose(15, 5)}"), (9, prose(1, 30))]
    left = corpus_pipeline.drop_contaminated(spark, documents(spark, clean + leaks), benchmark)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept(left) == sorted(clean, key=repr)


def test_one_near_duplicate_stays_whatever_the_ids(spark, benchmark):
    same = prose(20, 80)
    rows = [(None, same), (None, same), (3, same), (3, same + " end"), (4, same), (3, prose(21, 80)), (None, prose(22, 80)), (None, "")]
    left = kept(corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), benchmark))
    assert len([t for _, t in left if t.startswith(same)]) == 1
    assert [t for _, t in left if not t.startswith(same)] == [t for _, t in sorted(rows, key=repr) if not t.startswith(same)]


def test_tokens_decode_to_the_text(spark, benchmark):
    rows = [(1, "Grüße, world\n\n"), (None, None), (2, "")]
    found = corpus_pipeline.tokenize(spark, documents(spark, rows), benchmark)
    assert kept(found) == sorted([(i, t or "") for i, t in rows], key=repr)
    assert all(r.n_tokens == len(r.ids) for r in found.collect())
