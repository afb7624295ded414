"""Language prediction, phrase mining and hard negatives on small rows. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.llm import languages, negatives, phrases

# Syllables of four made-up languages; the first two and the last two are close relatives.
SYLLABLES = {"aa": "ka to mi ren sol", "ab": "ka to mi ren xul", "ba": "ptsch grüm wolz frit hönk", "bb": "ptsch grüm wolz frit jädd"}


def speech(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))).capitalize() for _ in range(words)) + "."


def test_languages_of_texts_not_learnt_from(spark):
    rng = random.Random(1)
    rows = [(n, speech(rng, lang), lang if n < 80 else None) for n, lang in enumerate(sorted(SYLLABLES) * 40)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 + 3 = ?!", "ba"), (903, speech(rng, "bb", 30_000), None), (904, *rows[1][1:])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    tree = languages.train(docs)
    assert sorted([tree.languages[n] for n in family] for family in tree.families) == [["aa", "ab"], ["ba", "bb"]]
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", languages.predicted_language(F.col("text"), tree).alias("found")).collect()}
    expected = {n: lang for n, lang in enumerate(sorted(SYLLABLES) * 40)} | {900: "und", 901: "und", 902: "und", 903: "bb", 904: "ab"}
    right = [found[n]["lang"] == lang for n, lang in expected.items()]
    assert len(found) == len(expected) and sum(right) >= 0.98 * len(right) and all(found[n]["lang"] == "und" for n in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_without_examples(spark):
    docs = spark.createDataFrame([("one text", None), (None, "aa")], "text string, lang string")
    assert languages.train(docs) is None
    assert {r[0]["lang"] for r in docs.select(languages.predicted_language(F.col("text"), None)).collect()} == {"und"}
    tree = languages.train(docs.withColumn("lang", F.lit("aa")))
    assert [r[0] for r in docs.select(languages.predicted_language(F.col("text"), tree)["lang"]).collect()] == ["aa", "und"]


def plain_phrases(rows, least, top):
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, tuple(words[at : at + size])) for size in range(1, 5) for at in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    best = defaultdict(list)
    for (lang, words), a in frequent.items():
        longer = [n for (other, more), n in frequent.items() if other == lang and len(more) > len(words) and any(more[at : at + len(words)] == words for at in range(len(more)))]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        best[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score) for lang, own in best.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("part_bits, held", [(None, phrases.HELD_RUNS), (1, 200)])
def test_phrases_match_counting_everything(spark, monkeypatch, part_bits, held):
    monkeypatch.setattr(phrases, "HELD_RUNS", held)
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    rng = random.Random(2)
    words = ["the", "The", "of", "és", "-", "x1", "new", "york", "city", *[f"w{n}" for n in range(300)]]
    weights = [1 / (n + 1) for n in range(len(words))]
    ends = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "! ?", " new york city ", " the of "]
    rows = [("".join(word + rng.choice(ends) for word in rng.choices(words, weights, k=rng.randrange(60))), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("the the the the the", "de"), ("of " * 3000, "en")] + [rows[0]] * 30
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(5)
    found = phrases.mine_phrases(docs, least=4, top=60, part_bits=part_bits)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 4, 60)
    assert found.count() > 60 and not phrases.mine_phrases(docs.limit(0)).count()


def test_merged_counters_lose_nothing_frequent():
    rng = np.random.default_rng(3)
    draws = rng.zipf(1.3, 20_000) % 5000
    least = 40
    capacity = len(draws) // least + 1
    prints, counts, lowered = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for part in np.array_split(draws, 40):
        own, n = np.unique(part, return_counts=True)
        prints, counts, cut = phrases.merge_counters(np.concatenate([prints, own]), np.concatenate([counts, n]), capacity)
        lowered += cut
    assert len(prints) <= capacity and 0 < lowered < least
    held = dict(zip(prints.tolist(), counts.tolist(), strict=True))
    for value, n in zip(*np.unique(draws, return_counts=True), strict=True):
        assert held.get(value, 0) <= n <= held.get(value, 0) + lowered


@pytest.mark.parametrize("bucket, block", [(negatives.ROWS_PER_BUCKET, negatives.ANCHORS_PER_BLOCK), (16, 7)])
def test_negatives_match_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(negatives, "ROWS_PER_BUCKET", bucket)
    monkeypatch.setattr(negatives, "ROWS_PER_SORT", 4 * bucket)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(n, rng.randrange(3), [rng.uniform(0.2, 3) * (x + rng.gauss(0, 0.4)) for x in rng.choice(centres)]) for n in range(400)]
    rows += [(400 + n, n % 3, [1.0, 0.5, 0.0, 0.0, 0.0, -1.0]) for n in range(60)] + [(470, 1, [0.0] * 6), (480, 2, [0.0] * 6)]
    whole = {n: (label, [int(np.floor(256 * x)) for x in vector]) for n, label, vector in rows}
    odd = [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (530, 1, [float("nan")] * 6), (540, 2, [float("inf")] * 6), (550, 1, []), (560, 1, [9.0, 9.0]), rows[5], rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).repartition(3)
    vectors = negatives.whole_vectors(table, F.col("vec_id"), F.col("label"), F.col("embedding"))
    found = negatives.mine_negatives(vectors, F.col("id") % 10 == 0, anchors_per_block=block).collect()
    expected = set()
    for anchor in range(0, 490, 10):
        if anchor not in whole:
            continue
        label, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, other, strict=True)), n) for n, (_, other) in whole.items() if n != anchor)
        for score, positive in [(s, n) for s, n in scored if whole[n][0] == label][:5]:
            near = [(s, n) for s, n in scored if whole[n][0] != label and -80 * score <= -100 * s <= -100 * score][:5]
            expected |= {(anchor, positive, rank, n, -score, -s) for rank, (s, n) in enumerate(near, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 500
    assert not negatives.mine_negatives(vectors.limit(0), F.col("id") > 0).count()
