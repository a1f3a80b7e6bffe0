"""Keep or reject documents by a decision list learned from labelled ones.

Sequential covering: grow a conjunction of thresholds that isolates rejected
documents, prune it on rows set apart, drop what it covers and go on.  The rules
become one ordered Spark conditional over a document's statistics, so all
documents are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_columns import with_values, with_window_hashes, with_words
from sluice.session import materialize
from sluice.sources.tables import read_table

# Most labelled rows that rules are learned from, drawn by a hash of doc_id.
LEARNING_ROWS = 20_000
THRESHOLDS = 24
MOST_CONDITIONS = 3
MOST_RULES = 8
LEAST_COVERED = 12
# Share of truly bad documents, on rows set apart, below which a rule is not used.
LEAST_PRECISION = 0.9

# Features that rules test, as SQL over the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """One threshold test on a feature."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text`` to every row and drop nothing but the helper columns.

    n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines (equal to
    an earlier line with a word), n_repeat_words (words in three-word windows
    found twice or more) and n_distinct_words.  Null and blank texts count 0.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in STATISTICS]
    out = with_window_hashes(with_words(docs.select(*kept), F.col("text")), 3, "windows")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    out = with_values(out, {"lines": lines, "ordered": F.sort_array("windows")})
    # Only texts with an equal pair of windows sort their windows again, with places.
    repeats = F.exists(F.sequence(F.lit(0), F.greatest(F.size("ordered") - 2, F.lit(0))),
                       lambda i: F.get("ordered", i) == F.get("ordered", i + 1))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    out = with_values(out, {"placed": placed})
    found = F.filter("placed", lambda x, i: F.coalesce(F.get("placed", i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("placed", i + 1)["h"] == x["h"], F.lit(False)))
    out = with_values(out, {"places": F.sort_array(F.transform(found, lambda x: x["i"]))})
    steps = F.transform("places", lambda x, i: F.least(F.coalesce(F.get("places", i + 1) - x, F.lit(3)), F.lit(3)))
    return with_values(out, {
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("words")).cast("long"),
    }).drop("words", "windows", "lines", "ordered", "placed", "places")


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
              "words", "windows", "lines", "ordered", "placed", "places"]


def base_failed() -> Column:
    """The fixed rule: fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _covers(rule: Rule) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered = covered & condition.column()
    return covered


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition of the largest information gain until only bad documents are covered."""
    rule: Rule = ()
    measured = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.expr(value).alias("value")) for name, value in FEATURES.items())))
    while len(rule) < MOST_CONDITIONS:
        cells = (rows.where(_covers(rule)).select("bad", measured.alias("m")).join(
            F.broadcast(rows.sparkSession.createDataFrame(list(cuts.items()), "feature string, cuts array<double>")),
            F.col("m.feature") == F.col("feature"))
            .groupBy("feature", F.size(F.filter("cuts", lambda c: F.col("m.value") > c)).alias("above"))
            .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        total = [sum(c.bad for c in cells if c.feature == "n_words"), sum(c.n for c in cells if c.feature == "n_words")]
        if not total[0] or total[0] == total[1]:
            break
        options = []
        for feature, values in cuts.items():
            for k, threshold in enumerate(values):
                for above in (True, False):
                    inside = [c for c in cells if c.feature == feature and (c.above > k) == above]
                    bad, n = sum(c.bad for c in inside), sum(c.n for c in inside)
                    if bad >= LEAST_COVERED:
                        options.append((bad * (log2(bad / n) - log2(total[0] / total[1])), Condition(feature, above, threshold)))
        most = max((gain for gain, _ in options), default=0.0)
        if most <= 1e-9:
            break
        # Of thresholds that do about as well, the one that rejects least.
        close = [condition for gain, condition in options if gain >= 0.98 * most]
        close = [c for c in close if (c.feature, c.above) == (close[0].feature, close[0].above)]
        rule = (*rule, max(close, key=lambda c: c.threshold if c.above else -c.threshold))
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of ``rule`` with the best precision on rows set apart; none if that is too low."""
    counts = rows.agg(*(F.struct(F.sum(F.when(_covers(rule[:k]), F.col("bad"))), F.count(F.when(_covers(rule[:k]), 1)))
                        for k in range(1, len(rule) + 1))).first()
    scored = [((bad or 0) / n if n else 0.0, bad or 0, k) for k, (bad, n) in enumerate(counts, 1)]
    precision, _, length = max(scored)
    return rule[:length] if precision >= LEAST_PRECISION else ()


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for rejecting documents, from rows of statistics with ``bad`` (0 or 1) and ``doc_id``.

    Rows that fail the fixed rule are left out.  Without labels there are no rules.
    """
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(3)) == 0
    rows = materialize(labelled.where(~base_failed()).withColumn("apart", apart))
    shares = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(value), shares).alias(name) for name, value in FEATURES.items())).collect()
    cuts = {}
    for name in FEATURES:
        values = sorted({value for row in found for value in row[name]})
        cuts[name] = sorted({*values, *((a + b) / 2 for a, b in zip(values, values[1:], strict=False))})
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _grow(rows.where("not apart"), cuts)
        rule = _prune(rows.where("apart"), rule) if rule else ()
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that fits decides, else a document stays."""
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(_covers(rule), False)
    return kept.otherwise(True)


def learned_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from at most ``LEARNING_ROWS`` of ``labels`` (doc_id, quality 0 or 1); rows without either are left out."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(LEARNING_ROWS))
    # The hint is safe: the limit bounds the rows.
    return learn_rules(with_statistics(docs.select("doc_id", "text").join(F.broadcast(materialize(chosen)), "doc_id")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every row of ``documents``, by rules learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    rules = learned_rules(docs, read_table(spark, tables_dir, "labels"))
    return with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that the learned rules keep."""
    rules = learned_rules(docs, read_table(spark, tables_dir, "labels"))
    return with_statistics(docs.select(F.struct(*docs.columns).alias("doc"), "text")).where(verdict(rules)).select("doc.*")
