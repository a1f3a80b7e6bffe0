"""Document statistics against plain Python, and rules on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from sluice.llm import quality_rules as q
from sluice.sources.tables import read_table

WORD = re.compile(r"[^ \t-\r]+")
ODD_TEXTS = [None, "", " \n ", "a", "a b c", "a b c a b c", "a a a a a", "x y z x y\nz", "l\nl\n l\n\nl\r\nl", "#$ é|é <>", "\x0b\x0c",
             "a b c d " * 5000, "q" * 50_000, "a\x85b \x1c 　"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics(spark, sf_small):
    texts = ODD_TEXTS + [r.text for r in read_table(spark, sf_small, "documents").limit(300).collect()]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = sorted(q.with_statistics(docs).collect(), key=lambda r: r.doc_id)
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [expected(t) for t in texts]


def test_learned_list_finds_planted_rules(spark):
    """Made-up statistics: bad rows have many symbols, or short words in long texts; a twentieth of the labels is wrong."""
    rng = random.Random(6)
    rows = []
    for k in range(6000):
        n, symbols, length = rng.randint(60, 3000), rng.choice([0, 0, 0, rng.random() * 0.2]), 3 + 4 * rng.random()
        bad = symbols > 0.08 or (length < 4 and n > 1500)
        chars = int(n * length)
        rows.append((k, int(bad != (rng.random() < 0.02)), bad, n, chars, int(chars * symbols), 10, 0, 0, n // 2))
    schema = ("doc_id long, bad int, truth boolean, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
              "n_repeat_words long, n_distinct_words long")
    table = spark.createDataFrame(rows, schema)
    rules = q.learn_rules(table.where("doc_id < 4000"))
    assert rules
    right = table.where("doc_id >= 4000").where(q.verdict(rules) != table.truth).count()
    assert right > 0.93 * 2000


def test_without_labels_the_fixed_rule_decides(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    none = spark.createDataFrame([(None, 1), (-5, 0), (1, None)], "doc_id long, quality int")
    assert q.learned_rules(docs, none) == []
    assert q.learned_rules(docs.limit(0), none) == []


def test_filter_returns_whole_rows(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents").selectExpr("*", "1 as n_words", "2 as bad")
    kept = q.keep_good_documents(spark, docs, sf_tiny)
    assert kept.columns == docs.columns
    assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert kept.subtract(docs).count() == 0
