"""Column expressions against plain Python, and the plan shapes that keep the costly steps cheap.

The lines and HTTP heads below are made up for the test; they include blank and null lines,
punctuation-only pieces, repeated words in any order, header names repeated in other letter cases
and header lines without a colon.
"""

import re
from collections import Counter

from pyspark.sql import functions as F

from loomkit.functions.text import line_tokens, repeated_tokens
from loomkit.functions.web import header_map
from loomkit.operators import text as text_ops
from loomkit.operators import web as web_ops
from loomkit.session import stage_bucketed_table, stage_table

LINES = [
    "The cat, the CAT and the dog.",
    "",
    "   ",
    None,
    "--- ... !!!",
    "a b a c b a",
    "tab\tseparated words_with_underscores 42 x42",
    "single",
    "Ünïcode letters drop, ascii stay",
]


def _python_tokens(line):
    if line is None:
        return None
    pieces = (re.sub(r"[^A-Za-z0-9_]", "", p).lower() for p in line.split(" "))
    return [p for p in pieces if p]


def _python_repeats(tokens):
    if tokens is None:
        return None
    counts = Counter(tokens)
    return sorted(w for w, n in counts.items() if n >= 2)


def test_line_tokens_and_repeats_match_python(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "id int, line string")
    tokens = line_tokens(F.col("line"))
    rows = df.select("id", tokens.alias("t"), repeated_tokens(tokens).alias("r")).orderBy("id").collect()
    for row, line in zip(rows, LINES):
        assert row.t == _python_tokens(line)
        assert (None if row.r is None else sorted(row.r)) == _python_repeats(_python_tokens(line))


def test_repeated_tokens_edge_arrays(spark):
    arrays = [[], ["a"], ["a", "a"], ["b", "a", "b", "a", "c", "b"], None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id int, t array<string>")
    got = [r.r for r in df.select("id", repeated_tokens(F.col("t")).alias("r")).orderBy("id").collect()]
    assert got == [[], [], ["a"], ["a", "b"], None]


def test_header_map_last_value_wins(spark):
    heads = [
        ("h1", "HTTP/1.1 200 OK\r\nA: 1\r\nB:  2 \r\na: 3\r\nno colon here\r\nC: x:y"),
        ("h2", "HTTP/1.1 404 Not Found"),
        ("h3", None),
        ("h4", "HTTP/1.0 200 OK\nDate: one\nDATE: two\ndate: three"),
    ]
    df = spark.createDataFrame(heads, "id string, head string")
    rows = {r.id: r.m for r in df.select("id", header_map(F.col("head")).alias("m")).collect()}
    assert rows["h1"] == {"a": "3", "b": "2", "c": "x:y"}
    assert rows["h2"] == {}
    assert rows["h3"] == {}
    assert rows["h4"] == {"date": "three"}


def test_word_pairs_match_brute_force(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    tokenized = text_ops.with_tokens(df)
    got = Counter({(r.w1, r.w2): r.n for r in text_ops.cooccurrence_counts(tokenized).collect()})
    expected = Counter()
    for line in LINES:
        tokens = _python_tokens(line) or []
        distinct = list(dict.fromkeys(tokens))
        repeats = {w for w, n in Counter(tokens).items() if n >= 2}
        for i, w in enumerate(distinct):
            if w in repeats:
                expected[(w, w)] += 1
            for v in distinct[i + 1 :]:
                expected[(w, v)] += 1
    assert got == expected


def test_html_tokenizer_runs_once_per_page(spark):
    pages = spark.createDataFrame(
        [("p1", '<a href="http://x.test/">x</a>'), ("p2", "<p>no anchors</p>"), ("p3", "<a name=n>")],
        "record_id string, body string",
    )
    hrefs = web_ops.page_hrefs(pages)
    plan = hrefs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sorted((r.record_id, r.href) for r in hrefs.collect()) == [("p1", "http://x.test/")]


def test_bucketed_table_is_not_shuffled_in_a_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(400).select((F.col("id") % 40).cast("string").alias("node"), F.col("id").alias("v"))
        shares = stage_bucketed_table(big, "join-check", 8, "node")
        small = stage_table(spark.range(40).select(F.col("id").cast("string").alias("node")), "join-check-keys")
        joined = small.join(shares, "node")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan, plan
        # Only the small side is shuffled to meet the buckets.
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert joined.count() == 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    from loomkit.plans import text as plans

    rows = [(n, "w", n, f"a b{n % 7} c") for n in range(900)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "line_id long, work string, line_no int, line string").coalesce(1).write.parquet(f"{folder}/corpus_lines.parquet")
    monkeypatch.setattr(plans, "LINES_PER_TASK", 50, raising=False)
    assert plans.dealt_lines(spark, folder).rdd.getNumPartitions() == 18
    stats = plans.pair_stats(spark, folder).first()
    assert (stats["total"], stats["n_unique"]) == (2700, 15)


def test_pairs_are_shuffled_under_one_short_key(spark):
    from loomkit.operators import text as ops

    lines = ops.with_tokens(spark.createDataFrame([("a b a",), ("b a",), ("_ 1",)], "line string"))
    counts = ops.cooccurrence_counts(lines)
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", counts._jdf.queryExecution().executedPlan().toString())
    assert keys and all(key.count("#") == 1 for key in keys)
    assert sorted(map(tuple, counts.collect())) == [("_", "1", 1), ("a", "a", 1), ("a", "b", 1), ("b", "a", 1)]


def test_a_rare_word_moves_once_per_line_with_all_its_partners(spark, monkeypatch):
    from itertools import combinations

    from loomkit.operators import text as ops

    # "the" and "of" are common here, all other words are rare.
    lines = [["the", f"r{n % 9}", "of", f"s{n % 7}", "the", f"r{n % 4}"] for n in range(60)] + [["x"], [], ["x", "x"]]
    monkeypatch.setattr(ops, "COMMON_ONE_IN", 3, raising=False)
    expected = Counter()
    for words in lines:
        expected.update(combinations(dict.fromkeys(words), 2))
        expected.update((word, word) for word, n in Counter(words).items() if n > 1)
    counts = ops.cooccurrence_counts(spark.createDataFrame([(words,) for words in lines], "tokens array<string>"))
    found = counts.collect()
    assert {(r["w1"], r["w2"]): r["n"] for r in found} == expected and len(found) == len(expected)
    moved = re.findall(r"Exchange hashpartitioning\((\w+)#", counts._jdf.queryExecution().executedPlan().toString())
    assert set(moved) == {"word"}


SENTENCES = "work string, line_no int, line string"


def _sentence_pairs(rows):
    counts = Counter()
    for work in {w for w, n, _ in rows if w is not None}:
        lines = sorted((n, line) for w, n, line in rows if w == work and n is not None and line is not None)
        for sentence in re.split(r"(?<=[.!?])", " ".join(line for _, line in lines)):
            tokens = _python_tokens(sentence)
            first = list(dict.fromkeys(tokens))
            counts.update((a, b) for i, a in enumerate(first) for b in first[i + 1 :])
            counts.update((a, a) for a in first if tokens.count(a) > 1)
    return counts


def test_sentences_go_on_over_many_chunks(spark):
    # Made up: a sentence over several chunks, chunks without a word, repeated rows, and rows without work, number or text.
    texts = ["So it. began", "and went on", "b a", "on and on", "", "a end. New b", "...", "? !", "", "c a", None, "b c. d", "d", "d e"]
    rows = [("x", n, line) for n, line in enumerate(texts)] + [("y", n, "no end a b") for n in range(5)] + [("z", 3, "one"), ("z", 9, "two")]
    rows += [("x", 2, "b a"), ("y", 1, "no end a b"), (None, 1, "lost a. b c"), ("x", None, "lost d. e f")]
    lines = spark.createDataFrame(rows, SENTENCES).repartition(3)
    for chunk_lines in (1, 2, 5, 4096):
        found = text_ops.sentence_cooccurrence_counts(lines, chunk_lines).collect()
        assert {(r["w1"], r["w2"]): r["n"] for r in found} == _sentence_pairs(rows), chunk_lines
        assert len(found) == len(_sentence_pairs(rows))
    assert text_ops.sentence_cooccurrence_counts(lines.limit(0)).count() == 0


def test_words_of_whole_sentences_do_not_move(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(text_ops, "stage_table", lambda df, name: stored.setdefault(name, df) and stage_table(df, name))
    lines = spark.createDataFrame([("x", n, "a b. c d.") for n in range(9)], SENTENCES).repartition(3)
    assert text_ops.sentence_cooccurrence_counts(lines).count() == 2
    # The lines move once, to the task of their chunk, which puts the sentences together.
    plan = stored["sentence-parts"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
