"""Word-count jobs: tokenizer rules, counts, sinks and sketches."""

from __future__ import annotations

import pytest

from sluice.operators import words
from sluice.plans import words as plans
from sluice.session import new_path
from sluice.sinks import files
from tests.conftest import assert_same_rows, duck

QUERIES = ["tokenize", "pair_with_one", "word_count", "running_word_count", "render_word_counts",
           "batch_word_count_job", "csv_sink", "csv_sink_unquoted"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf_small, name):
    con = duck(sf_small)
    assert_same_rows(getattr(plans, name)(spark, sf_small), con, getattr(plans, f"{name.upper()}_SQL"))


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_id long, value string")


def test_spaces_before_a_final_carriage_return_split(spark):
    rows = words.tokenize(lines(spark, ["a \r"])).collect()
    assert sorted(r.word for r in rows) == ["\r", "a"]


def test_tokenizer_rules(spark):
    df = lines(spark, ["a  b ", " a", "", " ", "x\ty\r", "The the"])
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == ["a", "", "b"]
    assert [w for _, w in sorted(got[2])] == ["", "a"]
    assert [w for _, w in sorted(got[3])] == [""]
    assert 4 not in got
    assert [w for _, w in sorted(got[5])] == ["x\ty\r"]
    assert [w for _, w in sorted(got[6])] == ["The", "the"]


def test_running_count_multi_block(spark, sf_small):
    toks = plans.tokens(spark, sf_small)
    small_blocks = words.running_word_count(toks, block_size=7)
    con = duck(sf_small)
    assert_same_rows(small_blocks, con, plans.RUNNING_WORD_COUNT_SQL)


def test_csv_round_trip_of_odd_words(spark):
    counts = spark.createDataFrame([("a,b", 2), ("", 1), ('say "hi"', 3), ("cr\r", 4), ("plain", 5)],
                                   "word string, count long")
    out = new_path(spark, "csv-test")
    files.write_csv(counts, out)
    lines_back = sorted(r.line for r in files.read_lines(spark, out).collect())
    assert '"a,b",2' in lines_back and '"",1' in lines_back and '"say ""hi""",3' in lines_back
    back = files.read_csv(spark, out, "word string, count long")
    assert sorted(back.collect()) == sorted(counts.collect())
    with pytest.raises(Exception):
        files.write_csv(counts, out)
    plain = new_path(spark, "csv-plain")
    files.write_csv(counts, plain, quoted=False)
    assert "a,b,2" in [r.line for r in files.read_lines(spark, plain).collect()]


def test_sketches_within_bounds(spark, sf_small):
    con = duck(sf_small)
    exact = con.execute(f"WITH {plans.TOKENS_CTE} SELECT count(*) FROM counts").fetchall()[0][0]
    est = plans.approx_distinct_words(spark, sf_small).collect()[0].distinct_words
    assert abs(est - exact) <= 0.05 * exact
    rows = con.execute(f"WITH {plans.TOKENS_CTE} SELECT word, \"count\" FROM counts").fetchall()
    total = sum(c for _, c in rows)
    exact_counts = dict(rows)
    got = {r.word: r.est_count for r in plans.approx_frequent_words(spark, sf_small).collect()}
    assert {w for w, c in rows if c >= 0.001 * total} <= set(got)
    assert all(exact_counts[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact_counts[w]) <= 0.05 * exact_counts[w] for w in got)
