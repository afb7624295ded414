"""Host cores and triangles, frequent word sets, phrases, speakers and unbeaten rows against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from loomkit.operators import host_graph, phrase_index, skyline, text
from loomkit.plans import text as text_plans


@pytest.fixture(scope="module")
def edges():
    """Two dense groups, a hub with many hosts that link only to it, a chain, and repeated links both ways."""
    rng = random.Random(6)
    dense = [(a, b) for group in ("ABCDEFG", "PQRST") for a, b in product(group, group) if a != b and rng.random() < 0.6]
    hub = [("hub", f"leaf{n}") for n in range(60)] + [("A", "hub"), ("hub", "B"), ("P", "hub")]
    return dense + hub + [("x1", "x2"), ("x2", "x3"), ("x2", "x1"), ("x1", "x2"), ("a", "A")]


def neighbours(edges):
    beside = defaultdict(set)
    for a, b in edges:
        beside[a].add(b)
        beside[b].add(a)
    return beside


def test_host_cores(spark, edges):
    beside, core = neighbours(edges), {}
    left = {host: set(near) for host, near in beside.items()}
    k = 0
    while left:
        host = min(left, key=lambda h: len(left[h]))
        k = max(k, len(left[host]))
        core[host] = k
        for other in left.pop(host):
            left[other].discard(host)
    found = host_graph.host_cores(spark.createDataFrame(edges, "domain string, link string")).collect()
    assert {tuple(r) for r in found} == {(host, len(near), core[host]) for host, near in beside.items()} and len(found) == len(beside)
    assert max(core.values()) > 2


def test_host_triangles(spark, edges):
    beside, expected = neighbours(edges), set()
    for host, near in beside.items():
        n = sum(b in beside[a] for a, b in combinations(near, 2))
        expected.add((host, len(near), n, n / (len(near) * (len(near) - 1) / 2) if len(near) > 1 else None))
    found = host_graph.host_triangles(spark.createDataFrame(edges, "domain string, link string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert sum(r["n_triangles"] for r in found) > 30


def test_graphs_without_links(spark):
    none = spark.createDataFrame([], "domain string, link string")
    assert host_graph.host_cores(none).collect() == host_graph.host_triangles(none).collect() == []


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(7)
    words = ["the", "The", "of", "cat,", "--", "", "sat", "to", "be!", "on", *[f"w{n}" for n in range(20)]]
    weights = [9, 3, 6, 5, 1, 1, 4, 4, 4, 3, *[1] * 20]
    rows = [(f"work{n % 3}", n // 3 // 2, n, " ".join(rng.choices(words, weights, k=rng.randrange(12)))) for n in range(600)]
    heads = [(f"work{n % 3}", 7 * n, 1000 + n, rng.choice(["FEN.", " ODO.\t\r", "FEN. ", "Odo.", "FEN.."])) for n in range(40)]
    rows = rows + heads
    rng.shuffle(rows)
    return rows


def tokens(line):
    kept = "".join(c for c in line if c == " " or c == "_" or c.isascii() and c.isalnum())
    return [word for word in kept.lower().split(" ") if word]


def as_table(spark, lines):
    return spark.createDataFrame(lines, "work string, line_no int, line_id long, line string")


@pytest.mark.parametrize("percent, least", [(4, 10), (0.5, 25), (90, 1)])
def test_frequent_word_sets(spark, lines, percent, least):
    held = [sorted(set(tokens(line))) for *_, line in lines]
    needed, expected = max(least, len(lines) * percent / 100), set()
    for size in range(3, 12):
        counts = Counter(words for line in held for words in combinations(line, size))
        expected |= {(" ".join(words), size, n) for words, n in counts.items() if n >= needed}
    found = text.frequent_word_sets(text.with_tokens(as_table(spark, lines)), percent, least).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_only_words_with_frequent_partners_are_combined(spark):
    held = [["a", "b", "c", "x"]] * 3 + [["a", "x", "y"], ["b", "y", "d"], ["a", "b", "d"], ["c", "d"]]
    rows = spark.createDataFrame([(words,) for words in held], "words array<string>")
    left = text.words_with_partners(rows, 3).collect()
    assert [r["words"] for r in left] == [["a", "b", "c", "x"]] * 3
    assert text.words_with_partners(rows, 8).count() == 0


def test_phrases(spark, lines, tmp_path, monkeypatch):
    monkeypatch.setattr(phrase_index, "LINES_PER_SLOT", 10)
    asked = ["of the", "To be", "the the", "The, the", "w1", "--", "never said", "the of the of"]
    works, expected = defaultdict(list), []
    for work, line_no, line_id, line in sorted(lines, key=lambda r: r[:3]):
        works[work] += [(word, line_no, line_id, at) for at, word in enumerate(tokens(line), 1)]
    for phrase, (work, words) in product(asked, works.items()):
        parts = tokens(phrase)
        hits = [n for n in range(len(words) - len(parts) + 1) if parts and [word[0] for word in words[n : n + len(parts)]] == parts]
        expected += [(phrase, work, *words[n][1:]) for n in hits]
    index = str(tmp_path / "index")
    phrase_index.write_index(as_table(spark, lines[:5]), index)
    phrase_index.write_index(as_table(spark, lines), index)
    found = phrase_index.find_phrases(spark, index, asked)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert "PushedFilters: [In(word" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slot", [5, 4096])
def test_speaker_shares(spark, lines, slot):
    speaker, speeches, spoken, words = {}, Counter(), Counter(), Counter()
    for work, _, _, line in sorted(lines, key=lambda r: r[:3]):
        bare = line.strip(" \t\r")
        if bare[:-1].isalpha() and bare[:-1].isupper() and bare[-1] == ".":
            speaker[work] = bare[:-1]
            speeches[work, bare[:-1]] += 1
        elif work in speaker:
            spoken[work, speaker[work]] += bool(tokens(line))
            words[work, speaker[work]] += len(tokens(line))
    found = text.speaker_shares(as_table(spark, lines), slot).collect()
    assert {tuple(r) for r in found} == {(*key, n, spoken[key], words[key]) for key, n in speeches.items()} and len(found) == len(speeches)


@pytest.mark.parametrize("block", [skyline.ROWS_PER_BLOCK, 20])
def test_unbeaten_rows(spark, monkeypatch, block):
    monkeypatch.setattr(skyline, "ROWS_PER_BLOCK", block)
    rng = random.Random(8)
    rows = [(n, *[rng.randrange(40) for _ in range(4)]) for n in range(1500)]
    rows += [(9001, 39, 39, 0, None), *[(9100 + n, *rows[n][1:]) for n in range(300)]]
    table = spark.createDataFrame(rows, "id long, a int, b int, c int, d int").repartition(6)
    whole = [row for row in rows if None not in row]
    expected = {row for row in whole if not any(other[1:] != row[1:] and all(x >= y for x, y in zip(other[1:], row[1:], strict=True)) for other in whole)}
    found = skyline.unbeaten(table, ["a", "b", "c", "d"])
    assert {tuple(r) for r in found.select(table.columns).collect()} == expected and len(expected) > 20
    assert skyline.unbeaten(table.limit(0), ["a", "b"]).collect() == []


def test_pairs_of_a_large_corpus_are_counted_where_its_lines_are_read(spark, lines, tmp_path):
    path = str(tmp_path / "corpus_lines.parquet")
    for files, exchanges in ((spark.sparkContext.defaultParallelism, 1), (1, 2)):
        as_table(spark, lines).repartition(files).write.mode("overwrite").parquet(path)
        spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 27))
        try:
            plan = text_plans.cooccurrence_counts(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert plan.count("Exchange ") == exchanges, plan


def test_places_of_common_words_are_not_combined_before_they_are_shuffled(spark, tmp_path):
    from loomkit.operators import phrase_index as index

    lines = spark.createDataFrame([("w", 1, 1, "the the the"), ("w", 2, 2, "end")], "work string, line_no int, line_id long, line string")
    index.write_index(lines, str(tmp_path / "index"))
    found = index.find_phrases(spark, str(tmp_path / "index"), ["the the", "the end"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") < plan.index("Exchange hashpartitioning(phrase")
    assert sorted(map(tuple, found.collect())) == [("the end", "w", 1, 1, 3), ("the the", "w", 1, 1, 1), ("the the", "w", 1, 1, 2)]
