"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by pattern. They seed a
bootstrap: the words next to them become lexical contexts, contexts are scored by the share
of known identifiers among what they surround, and other identifier-shaped tokens by the
contexts they appear in. Some rounds later, tokens in high-scoring contexts count as
identifiers too (access keys, tokens, account numbers). All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.storage import saved
from feedloom.sources.tables import read_table

# Each pattern finds the same leftmost matches as its plain form, but never tries a run of
# characters twice, so its time is linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: tokens of ten or more ASCII letters and digits with a digit among them
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{10,}+"

KINDS = ["email", "ip", "card", "phone", "id"]
ROUNDS = 4
LEAST_SCORE = 0.5
#: characters on each side in which the neighbouring word is looked for
CONTEXT_CHARS = 48


def _passes_luhn(digits: Column) -> Column:
    def weighed(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str) -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(docs: DataFrame, kind: str, pattern: str, sign: str) -> DataFrame:
    """Every match of ``pattern`` with its start and end in code points and the words next
    to it. Only texts that hold ``sign`` are searched."""
    found = docs.where(F.col("text").rlike(sign)).select(
        "id", "digest", F.split("text", pattern, -1).alias("between"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"))
    rows = found.where(F.size("values") > 0).select("id", "digest", F.posexplode(F.transform("values", lambda value, i: F.struct(
        value.alias("value"), F.length(F.get("between", i)).alias("gap"),
        F.right(F.get("between", i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(CONTEXT_CHARS)).alias("after")))).alias("at", "m")).select("id", "digest", "at", "m.*")
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("id", "digest").orderBy("at"))
    return rows.distinct().withColumn("end", upto).where(_valid(kind)).select(
        "id", "digest", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value",
        F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1)).alias("left"),
        F.lower(F.regexp_extract("after", r"^\P{L}*(\p{L}+)", 1)).alias("right"))


def _discovered(seeds: DataFrame, tokens: DataFrame) -> DataFrame:
    """Values of ``tokens`` that their contexts mark as identifiers."""
    both = seeds.select("value", "left", "right", F.lit(1.0).alias("seed")).union(
        tokens.select("value", "left", "right", F.lit(0.0).alias("seed")))
    sides = F.explode(F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"))).alias("context")
    graph = saved(both.select("value", "seed", sides).where(F.length("context") > 1)
                  .groupBy("value", "context").agg(F.max("seed").alias("seed")), "personal_data")
    scores = graph.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        contexts = graph.join(scores, "value").groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("weight"))
        scores = saved(graph.join(contexts, "context").groupBy("value").agg(
            F.greatest(F.max("seed"), 1 - F.exp(F.sum(F.log1p(-F.col("weight"))))).alias("score")), "personal_data")
    return scores.where(F.col("score") >= LEAST_SCORE).select("value")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id, ``text_hash`` (``xxhash64`` of the text, which
    tells rows apart that repeat an id) and ``spans``, an array of ``kind`` (email, ip,
    card, phone, or id for an identifier found by context), ``start`` and ``end`` (code
    points, end exclusive), by kind in that order, then start. Matches of one pattern do
    not overlap; ids never overlap another kind. Null and empty texts have no spans.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    base = saved(_matches(source, "email", EMAIL, "@").union(_matches(source, "ip", IP, r"[0-9]\.[0-9]"))
                 .union(_matches(source, "card", CARD, "[0-9]")).union(_matches(source, "phone", PHONE, r"\+[0-9]")), "personal_data")
    tokens = saved(_matches(source, "id", TOKEN, "[0-9]"), "personal_data")
    same = tokens["id"].eqNullSafe(base["id"]) & (tokens["digest"] == base["digest"])
    free = tokens.join(base, same & (tokens["start"] < base["end"]) & (base["start"] < tokens["end"]), "left_anti")
    more = free.join(_discovered(base, free), "value", "left_semi").select(base.columns)

    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = base.union(more).groupBy(F.col("id").alias("key"), "digest").agg(
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("spans"))
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return source.select("id", "digest").join(spans, F.col("id").eqNullSafe(F.col("key")) & (source["digest"] == spans["digest"]), "left").select(
        F.col("id").alias(id_col), source["digest"].alias("text_hash"),
        F.coalesce(F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(kind), F.array().cast(kind)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of overlapping spans the
    one that begins first names the replacement, which covers them all."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        own = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        return F.when((F.size(done) > 0) & (s["start"] < F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(own)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    merged = F.aggregate(ordered, F.array().cast("array<struct<start: bigint, end: bigint, kind: string>>"), add)
    ends = F.concat(F.array(F.lit(0).cast("bigint")), merged["end"])
    pieces = F.transform(merged, lambda s, i: F.concat(
        F.substring(text, F.get(ends, i) + 1, s["start"] - F.get(ends, i)), F.lit("["), s["kind"], F.lit("]")))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))).otherwise(text)


def document_personal_data(spans: DataFrame) -> DataFrame:
    """Counts by kind and a digest of the patterns' spans, with all spans as text."""
    def written(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id", *map(count, KINDS[:4]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What personal data every document holds, and where."""
    return document_personal_data(personal_data(read_table(spark, base_dir, "documents")))
