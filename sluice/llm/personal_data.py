"""Find personal data: fixed patterns, and identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers are matched by pattern.
These matches are seeds.  The two words before a seed are a context, where a line
or text start counts as a word and numbers and addresses are all alike; a context
is as trustworthy as the share of its identifiers that are already believed, and
an identifier is believed as far as its contexts are.  A few rounds of this
spread belief from the seeds.  Identifiers in trusted contexts are then reported
too and become seeds themselves, until they lead to no new context.  Everything runs on SQL functions; the scored graph holds identifiers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_columns import with_values
from sluice.session import materialize, new_path
from sluice.sources.tables import read_table

# Possessive forms of: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+   [0-9]+(\.[0-9]+){3}
# [0-9]([ -]?[0-9])+   \+[0-9][ ().0-9-]+[0-9].  They match the same text in time linear in its length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Anything that looks like an identifier: a run of its characters with a digit in it.
IDENTIFIER = r"(?<![0-9A-Za-z._%@+-])(?=[A-Za-z._%@+-]{0,40}[0-9])[0-9A-Za-z._%@+-]{6,64}(?![0-9A-Za-z._%@+-])"
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = r"([^ \t]+[ \t]+[^ \t]+)[ \t]*$"
LINE_START = r"[ \t]*[\n-\r][ \t-\r]*"
VARYING_WORD = r"[^ \t]*[0-9@][^ \t]*"
CONTEXT_CHARS = 60
BLOCK_SPANS = 256
ROUNDS = 3
# Seeds that a context needs, and the belief from which its other identifiers count as personal data.
LEAST_SEEDS = 5
LEAST_BELIEF = 0.8
SPAN = "array<struct<kind:string,start:int,end:int,value:string,context:string>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its place in code points and the two words before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Text between matches and matches take turns, so their lengths add up to places.
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["before"])
        end = start + F.length(F.coalesce(turn["match"], F.lit("")))
        recent = F.right(F.concat(state["recent"], turn["before"]), F.lit(CONTEXT_CHARS))
        words = F.regexp_replace(F.regexp_replace(recent, LINE_START, " ^ "), VARYING_WORD, "#")
        context = F.lower(F.regexp_extract(words, CONTEXT, 1))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), turn["match"].alias("value"),
                        context.alias("context"))
        return F.struct(end.alias("at"), F.concat(recent, F.coalesce(turn["match"], F.lit(""))).alias("recent"),
                        F.concat(state["spans"], F.array(span).cast(SPAN)).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["recent"].alias("recent"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(block, begin, step, lambda s: F.struct(
            s["at"].alias("at"), s["recent"].alias("recent"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

    # A list is copied whenever it grows, so spans gather in short lists first.
    blocks = F.transform(F.array(turns), lambda all_turns: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_turns) - 1) / BLOCK_SPANS).cast("int")),
        lambda k: F.slice(all_turns, k * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS))))[0]
    start = F.struct(F.lit(0).alias("at"), F.lit("^ ^ ").alias("recent"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    return F.filter(F.flatten(F.aggregate(blocks, start, block_step)["blocks"]), lambda s: s["value"].isNotNull())


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]+", "")
    size = F.length(digits)
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$"))
            .when(span["kind"] == "card", size.between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", size.between(9, 15)).otherwise(True))


def _overlaps(span: Column, spans: str) -> Column:
    return F.exists(spans, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _scored_contexts(edges: DataFrame) -> DataFrame:
    """Contexts (context, belief, kind) that the seeds among ``edges`` (context, value, seed) make trustworthy."""
    seeded = edges.where("seed is not null").groupBy("context", F.col("seed").alias("kind")).agg(
        F.count("*").alias("seeds")).where(f"seeds >= {LEAST_SEEDS}").drop("seeds")
    graph = materialize(edges.join(seeded, "context").withColumn("belief", F.when(F.col("seed") == F.col("kind"), 1.0).otherwise(0.0)))
    scored = None
    for _ in range(ROUNDS):
        scored = materialize(graph.groupBy("context", "kind").agg(F.avg("belief").alias("trust")))
        # Independent contexts support each other: belief is 1 - product of their doubts.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        believed = graph.join(scored, ["context", "kind"]).groupBy("value", "kind").agg((1 - doubt).alias("spread"))
        graph = materialize(graph.join(believed, ["value", "kind"]).withColumn(
            "belief", F.when(F.col("seed") == F.col("kind"), 1.0).when(F.col("seed").isNull(), F.col("spread")).otherwise(0.0)).drop("spread"))
    best = F.max(F.struct(F.col("trust").alias("belief"), "kind")).alias("best")
    return scored.where(f"trust >= {LEAST_BELIEF}").groupBy("context").agg(best).select("context", "best.*")


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Score contexts (context, belief, kind) from ``mentions`` (context, value, kind; kind is null for unknown identifiers).

    Mentions are counted per context and identifier first, so a frequent one weighs one edge.
    """
    edges = materialize(mentions.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("seed")))
    trusted = new = materialize(_scored_contexts(edges))
    while not new.isEmpty():
        found = edges.where("seed is null").join(new, "context").groupBy("value").agg(F.max(F.struct("belief", "kind")).alias("found"))
        found = materialize(found.select("value", "found.kind"))
        if found.isEmpty():
            break
        edges = materialize(edges.join(found, "value", "left").select("context", "value", F.coalesce("seed", "kind").alias("seed")))
        new = materialize(_scored_contexts(edges).join(trusted, "context", "left_anti"))
        trusted = materialize(trusted.union(new))
    return trusted


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): key, doc_id, base, spans.

    ``base`` holds the pattern matches by kind (email, ip, card, phone) and start;
    ``spans`` adds identifiers of trusted contexts.  Places are code points, the end
    excluded.  Null and empty texts have no spans.  ``key`` is a hash of doc_id and
    text, so rows may repeat a doc_id or lack one.
    """
    spark = docs.sparkSession
    path = new_path(spark, "spans")
    text = F.coalesce("text", F.lit(""))
    rows = with_values(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")), {"text": text})
    present = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    for kind, pattern in {**PATTERNS, "other": IDENTIFIER}.items():
        some = present.get(kind, F.lit(True)) & F.col("text").rlike("[0-9]" if kind not in present else pattern)
        rows = with_values(rows, {kind: F.when(some, _matches(F.col("text"), kind, pattern)).otherwise(F.array().cast(SPAN))})
    rows = with_values(rows, {"base": F.filter(F.concat(*PATTERNS), _valid)})
    rows.select("key", "doc_id", "base", F.filter("other", lambda s: ~_overlaps(s, "base")).alias("other")).write.parquet(path)
    rows = spark.read.parquet(path)

    seeds = rows.select(F.inline("base")).select("context", "value", "kind")
    others = rows.select("key", F.inline("other"))
    trusted = trusted_contexts(seeds.union(others.select("context", "value", F.lit(None).cast("string"))))
    found = others.drop("kind").join(trusted, "context").groupBy("key").agg(
        F.collect_set(F.struct("kind", "start", "end", "value", "context")).alias("found"))
    order = F.array(*(F.lit(kind) for kind in PATTERNS))
    ranked = F.transform(F.concat("base", F.coalesce("found", F.array().cast(SPAN))), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.join(found, "key", "left").select("key", "doc_id", "base", F.array_sort(ranked).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    spans = personal_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return spans.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; n_chars follows the text."""
    spans = personal_spans(docs).where("size(spans) > 0").dropDuplicates(["key"]).select("key", F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("spans"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("doc.text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("doc.text"), s["at"] + 1, F.length("doc.text"))))
    joined = with_values(keyed.join(spans, "key", "left"), {"masked": F.coalesce(masked, "doc.text")})
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return joined.select(*(changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))
