"""Corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loomkit.llm import captures, curriculum, exact, lines, quality, queries, secret_scan, simhash, suffixes, templates, url_filter
from loomkit.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, row string, key string"


def docs_of(spark, texts, source="s"):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(n, text, None, source, "r", "k") for n, text in enumerate(texts)], DOCS)


def prose(rng, words):
    return " ".join(rng.choice(["ba", "ke", "lo", "mi", "nu"]) + rng.choice(["ran", "tel", "vis", "zon"]) + str(rng.randrange(90)) for _ in range(words))


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(n, n + 1) for n in range(300, 340)] + [(7, 7), (None, 3)]
    label = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in label:
        for a, b in links:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == label and len(found) == len(label)


@pytest.mark.parametrize("key_bits, depth, capacity", [(64, 14, 10_000), (4, 3, 2)])
def test_exact_copies_survive_key_collisions(spark, key_bits, depth, capacity):
    texts = ["a b", "ab", "a\tb ", None, "", " \n", "x" * 5000, *[f"t{n}" for n in range(60)], "ab"]
    prints = exact.text_prints(docs_of(spark, texts))
    found = exact.find_copies(prints, exact.build_index(prints, capacity, depth, key_bits), key_bits).collect()
    groups = {}
    for n, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), n))
    expected = {n: (min(group)[1], len(group), min(group)[1] == n) for group in groups.values() for _, n in group}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_dropping_copies_keeps_columns_and_one_repeated_row(spark):
    docs = docs_of(spark, ["same", "same", "other"])
    kept = exact.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["other", "same"]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[n : n + 3]) for n in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for text in (None, "", " \n", "One", "One TWO", "É a\x0bb c\td", "the the the the the", "w " * 40_000):
        assert simhash.simhash(text, 3) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("distance, pairwise", [(2, 32), (2, 1), (1, 1), (3, 32)])
def test_fingerprint_links_connect_all_within_distance(spark, distance, pairwise):
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, pairwise=pairwise)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    label = {v: v for v in signed}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
    for _ in range(20):
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    assert {v: found.get(v, v) for v in signed} == label


def test_questions_are_found_with_other_values_only_if_consistent(spark):
    asked = "If Alice buys 12 red apples and eats 3 kg today then how many apples does Alice still have from the 12 she bought"
    renamed = asked.replace("Alice", "Robert").replace("12", "80").replace("3 kg", "9 lb")
    mixed = renamed.replace("does Robert", "does Martin").replace("the 80", "the 7")
    texts = ["Before. " + asked + " After.", "so\n" + renamed, mixed, None, "", "nothing of the kind " * 30, asked.upper()]
    benchmark = spark.createDataFrame([(1, asked), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["changed"]) for r in templates.find_questions(docs_of(spark, texts), benchmark).collect()}
    assert found[0] == (1, False) and found[1] == (1, True) and not {2, 3, 4, 5} & set(found)
    assert 0 not in {r["doc_id"] for r in templates.drop_contaminated(docs_of(spark, texts), benchmark).collect()}


def test_questions_are_found_whatever_their_case_and_surroundings(spark):
    asked = "What is the capital of France?"
    texts = [f"12) {asked}", asked.lower(), asked.title(), asked.upper(), "What is the price of France?"]
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    found = {r["doc_id"]: (r["windows"], r["item_windows"], r["changed"]) for r in templates.find_questions(docs_of(spark, texts), benchmark).collect()}
    assert found == {n: (2, 2, False) for n in range(4)}


def test_copies_are_found_beside_other_questions_of_their_template(spark):
    rng = random.Random(9)
    benchmark = spark.createDataFrame([(1, "What is 7 times 5 exactly?"), (2, "How far is 12 km from here?")], "item_id long, text string")
    asked = [*["What is 7 times 5 exactly?"] * 2, *["How far is 12 km from here?"] * 2, "What is 9 times 3 exactly?", "What is 7 times 9 exactly?", "How far is 3 km from here?", "Nothing at all."]
    texts = [" ".join(rng.choices(asked, k=5)) for _ in range(60)]
    found = {(r["doc_id"], r["item_id"]) for r in templates.find_questions(docs_of(spark, texts), benchmark).collect()}
    copied = {(n, item) for n, text in enumerate(texts) for item, question in ((1, asked[0]), (2, asked[2])) if question in text}
    assert copied <= found and {pair[0] for pair in copied} != set(range(60))


def test_dropping_near_copies_goes_by_row(spark):
    rng = random.Random(10)
    long = prose(rng, 400)
    near = next(text for n in range(999) if 0 < (plain_simhash(text := f"{long} end{n}") ^ plain_simhash(long)).bit_count() <= 2)
    rows = [(n, text) for text in (long, near, prose(rng, 50)) for n in (5, 5, 2, None)] + [(7, None), (None, ""), (8, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("r")).withColumn("component", F.lit(1))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:5]) for r in kept.collect()) == sorted([(2, long[:5]), (2, rows[8][1][:5]), (7, ""), (8, "other")])


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    good = ["\n".join(prose(rng, 30).capitalize() + "." for _ in range(4)) for _ in range(60)]
    bad = [g.split("\n")[0] + "\n" + "\n".join(" | ".join(line.upper().split()) + " !!" for line in g.split("\n") * 3) for g in good]
    docs = docs_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(n, int(n < 60), 0) for n in range(0, 120, 2)] + [(1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    field = quality.train(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), field)).collect()}
    assert all((scores[n] >= 0.5) == (n < 60) for n in range(1, 120, 2))
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 122
    assert quality.train(docs, labels.limit(0)) is None


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    docs = docs_of(spark, [prose(rng, rng.randrange(1, 40)) for _ in range(400)], "big").union(docs_of(spark, [prose(rng, 20)] * 50 + [None, ""], None)).union(docs_of(spark, [prose(rng, 9)] * 90, "c"))
    rows = curriculum.place_documents(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] and all(0 <= m <= 1 for m in r["moments"]) for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets)) and all(t <= 2 * s for s, t in targets.items())
    for size, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 40
    mixed = curriculum.training_order(docs.withColumn("position", F.lit(1))).collect()
    order = [r["position_"] for r in mixed]
    assert order == sorted(order) and len(order) == sum(len(r["moments"]) for r in rows)


def test_mix_lists_documents_in_training_order(spark, tmp_path):
    rng = random.Random(31)
    docs = docs_of(spark, [prose(rng, 20) for _ in range(300)], "a").union(docs_of(spark, [prose(rng, 5)] * 60 + [None], "b"))
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    first = [min(r["moments"], default=2) for r in queries.source_mix(spark, str(tmp_path)).collect()]
    assert len(first) == 361 and first == sorted(first) and first[0] < 0.1


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for count in range(9):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(count)]
        assert list(captures.loser_tree_merge(runs)) == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark):
    rows = [(1, "http://a.test/x", "<p>é</p>"), (2, "http://www.a.test/", "<p>é</p>"), (3, None, None), (4, "http://b.test/\r\nWARC/1.1", "a\r\n\r\nWARC/1.1\r\nb"), (5, "http://a.test/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = captures.write_archives(spark, pages, F.concat(F.lit("p:"), "page_id"), F.col("url"), F.col("html"))
    number = F.substring_index("record_id", ":", -1).cast("long")
    index = captures.merge_runs(captures.mark_revisits(captures.capture_runs(spark, folder), number)).collect()
    assert [r["url_key"] for r in index] == sorted(r["url_key"] for r in index)
    found = {int(r["record_id"][2:]): (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index}
    first = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        lead = first.setdefault(payload, page_id)
        kind = ("response", None) if lead == page_id else ("revisit", lead)
        assert found[page_id] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)


def test_runs_stay_in_order_and_damaged_archives_keep_their_start(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(n, f"http://h{n % 7}.test/{n}", "same" if n % 3 else f"p{n}") for n in range(90)], "page_id long, url string, html string")
    folder = captures.write_archives(spark, pages.repartition(4), F.concat(F.lit("p:"), "page_id"), F.col("url"), F.col("html"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = captures.mark_revisits(captures.capture_runs(spark, folder), F.substring_index("record_id", ":", -1).cast("long"))
        runs = captures.sorted_runs(marked).select(F.spark_partition_id().alias("task"), *captures.ORDER).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({(r["task"], r["archive"]) for r in runs}) == len({r["archive"] for r in runs}) > 1
    for archive in {r["archive"] for r in runs}:
        own = [tuple(r)[1:] for r in runs if r["archive"] == archive]
        assert own == sorted(own)
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <NAME>\r\nContent-Length: 400\r\n\r\n" + bytes(range(200)) * 2 + b"\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record.replace(b"NAME", b"first")) + gzip.compress(record.replace(b"NAME", b"cut"))[:-40])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record.replace(b"NAME", b"whole")) + b"no gzip")
    assert {r["record_id"] for r in captures.capture_runs(spark, str(tmp_path)).collect()} == {"first", "whole"}


def test_secrets_are_found_once_per_text_and_rule(spark, tmp_path):
    # Invented credentials.
    texts = ["é token = 'abcdef1' and TOKEN:short", "key AKIA" + "Z" * 16 + " " + "0a" * 12, None, "", "token:token:abcdefgh"]
    docs = docs_of(spark, [*texts, texts[0]])
    ledger = str(tmp_path / "ledger")
    spans = secret_scan.written_spans(F.col("found"))
    for _ in range(2):
        found = {r["path"]: r["spans"] for r in secret_scan.scan(docs, F.col("doc_id"), F.col("text"), ledger).select("path", spans.alias("spans")).collect()}
        assert found == {0: "assign:2:18", 1: "access:4:24,hex:25:49", 2: "", 3: "", 4: "", 5: "assign:2:18"}
        assert spark.read.parquet(ledger).count() == 4 * 3
    doubled = str(tmp_path / "doubled")
    for _ in range(2):
        spark.read.parquet(ledger).write.mode("append").parquet(doubled)
    again = secret_scan.scan(docs, F.col("doc_id"), F.col("text"), doubled).select("path", spans.alias("spans")).collect()
    assert {r["path"]: r["spans"] for r in again} == found
    newer = [rule._replace(version=2) if rule.kind == "hex" else rule for rule in secret_scan.RULES]
    secret_scan.scan(docs, F.col("doc_id"), F.col("text"), ledger, newer)
    assert spark.read.parquet(ledger).count() == 4 * 3 + 4


def test_known_texts_stay_where_they_are_read(spark, monkeypatch):
    texts = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", "z")], "blob string, text string")
    ledger = spark.createDataFrame([("a", "r@1"), ("a", "s@1"), ("b", "r@1"), ("b", "r@1")], "blob string, rule string")
    for few in (secret_scan.FEW_BLOBS, 0):
        monkeypatch.setattr(secret_scan, "FEW_BLOBS", few)
        found = secret_scan.unseen_texts(texts, ledger, 2)
        assert {tuple(map(str, r)) for r in found.collect()} == {("b", "y", "['r@1']"), ("c", "z", "[]")}
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert ("LeftSemi" in plan) == bool(few)


def test_filter_clears_most_urls_whatever_the_length_of_the_list(spark):
    listed = spark.range(20_000).select(F.concat(F.lit("http://h.test/"), "id").alias("u"))
    pages = spark.range(10_000, 30_000).select(F.col("id").alias("page_id"), F.concat(F.lit("https://www.h.test/"), "id", F.lit("#x")).alias("url"))
    found = url_filter.judge(pages, listed).groupBy("verdict").agg(F.count("*"), F.count_if("possible")).collect()
    found = {verdict: (n, possible) for verdict, n, possible in found}
    assert found["block"] == (10_000, 10_000) and found["allow"][0] == 10_000 and found["allow"][1] < 200


def test_url_verdicts_do_not_depend_on_the_filter(spark):
    urls = ["http://A.Example.net/en/1", "http://x.net", "http://x.net/", "no url", None, "https://www.bad.org/p/?utm_source=a#t", "http://bad.org/p", "http://bad.org/q", "http://s.org/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/p",), ("http://bad.org/p",), (None,), ("http://s.org/fr/1",)], "u string")
    for blocks in (None, 1, url_filter.BROADCAST_BLOCKS + 1):
        found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge(pages, listed, blocks=blocks).collect()}
        assert found == {
            0: ("example.net/en/", "allow"), 1: (None, "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow"),
            5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: ("org/fr/", "allow"),
        }


def test_shared_passages_cover_every_common_stretch(spark):
    rng = random.Random(11)
    passage, short = prose(rng, 60), prose(rng, 40)
    texts = [f"{prose(rng, rng.randrange(80))} {rng.choice([passage, passage, short])} {prose(rng, rng.randrange(80))}" for _ in range(30)]
    texts += [prose(rng, 300), None, "", passage]
    found = {(r["doc_id"], r["start"], r["end"]) for r in suffixes.shared_passages(docs_of(spark, texts)).collect()}
    expected = {n: len(text.partition(passage)[0].split()) for n, text in enumerate(texts) if text and passage in text}
    assert {n for n, _, _ in found} == set(expected)
    assert all(start <= expected[n] and end >= expected[n] + 60 and end - start <= 64 for n, start, end in found)


def test_shared_passages_are_reported_at_every_place(spark):
    rng = random.Random(23)
    blocks = [prose(rng, 70), prose(rng, 55), "of " * 120, prose(rng, 30)]
    texts = [" ".join(part for _ in range(5) for part in (rng.choice(blocks), prose(rng, rng.randrange(30)))) for _ in range(12)]
    texts += [f"{'of ' * 900}{prose(rng, 60)}", " ".join([prose(rng, 60)] * 4)]
    words = [text.split() for text in texts]
    windows = [[" ".join(text[n : n + 50]) for n in range(len(text) - 49)] for text in words]
    holders = {}
    for n, own in enumerate(windows):
        for window in own:
            holders.setdefault(window, set()).add(n)
    expected = {(n, at + m) for n, own in enumerate(windows) for at, window in enumerate(own) if len(holders[window]) > 1 for m in range(50)}
    found = suffixes.shared_passages(docs_of(spark, texts)).collect()
    covered = {(r["doc_id"], at) for r in found for at in range(r["start"], r["end"])}
    assert expected <= covered and len(covered - expected) <= 2 * len(found)
    assert {n for n, _ in covered} == set(range(13))


def test_similar_lines_keep_one(spark):
    rng = random.Random(13)
    base = [prose(rng, 25) for _ in range(20)]
    near = [line.replace(line.split()[4], "changed") for line in base]
    rows = docs_of(spark, ["\n".join([*base, ""]), "\n".join([*near, "x", "  "]), "x", None, ""])
    found = {(r["doc_id"], r["line_no"]): r for r in lines.similar_lines(rows).collect()}
    assert len(found) == 42
    assert all(found[0, n]["component"] == found[1, n]["component"] and found[0, n]["kept"] and not found[1, n]["kept"] for n in range(20))
    assert found[1, 20]["kept"] and not found[2, 0]["kept"]


def test_lines_at_exactly_the_least_similarity_are_similar(spark):
    line = "abcdefghijklmnopqrstuvwxyz0123456789ABC"
    texts = spark.createDataFrame([(1, line), (2, line[:32]), (3, line[:31])], "id long, line string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in lines.similar_pairs(pairs, texts).collect()] == [(1, 2)]


def test_only_texts_of_candidates_are_stored(spark, monkeypatch):
    rng = random.Random(29)
    stored = {}
    bucketed, plain = lines.stage_bucketed_table, lines.stage_table
    monkeypatch.setattr(lines, "stage_bucketed_table", lambda df, name, *rest: stored.setdefault(f"{name} {len(stored)}", bucketed(df, name, *rest)))
    monkeypatch.setattr(lines, "stage_table", lambda df, name: stored.setdefault(f"{name} {len(stored)}", plain(df, name)))
    texts = [prose(rng, 30) for _ in range(300)]
    rows = lines.similar_lines(docs_of(spark, [*texts, texts[0] + "."])).collect()
    assert sum(not r["kept"] for r in rows) == 1
    texts_in = {name: df.count() for name, df in stored.items() if "line" in df.columns}
    assert texts_in and max(texts_in.values()) < 30


def test_crowded_bands_lose_no_link(spark):
    rng = random.Random(17)
    texts = []
    for _ in range(4):
        words = prose(rng, 30).split()
        for _ in range(16):
            texts.append(" ".join(words))
            words[rng.randrange(2, 30)] = prose(rng, 1)
    runs = [{text[n : n + 5] for n in range(len(text) - 4)} for text in texts]
    label = list(range(len(texts)))
    near = [(a, b) for a in label for b in label if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])]
    for _ in texts:
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    groups = {}
    for r in lines.similar_lines(docs_of(spark, texts)).collect():
        groups.setdefault(r["component"], set()).add(r["doc_id"])
    assert sorted(map(min, groups.values())) == sorted(set(label))
    assert all({label[n] for n in group} == {min(group)} for group in groups.values())


def test_similar_lines_are_found_when_short_or_without_spaces(spark):
    rng = random.Random(19)
    solid = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(size)) for size in (29, 64, 68, 69, 140)]
    pairs = [(line, line + "\u3002") for line in solid] + [("\u3002" + line, line) for line in solid]
    pairs += [("Total amount: 15", "Total amount: 16"), ("Copyright 2019 Acme", "Copyright 2019 Acme."), ("http://a.test/list?page=1&sort=up", "http://a.test/list?page=1&sort=us")]
    pairs += [(f"{word} items: {n}0", f"{word} items: {n}1") for n, word in enumerate(prose(rng, 60).split())]
    texts = ["\n".join(side) for side in zip(*pairs, strict=True)]
    found = {(r["doc_id"], r["line_no"]): r["component"] for r in lines.similar_lines(docs_of(spark, texts)).collect()}
    runs = [[{text[n : n + 5] for n in range(len(text) - 4)} for text in pair] for pair in pairs]
    near = [n for n, (one, other) in enumerate(runs) if len(one & other) >= 0.8 * len(one | other)]
    assert len(near) > 60 and all(found[0, n] == found[1, n] for n in near)


def test_parts_cover_the_distance():
    sample = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500).tolist()
    for distance in range(4):
        parts = simhash.plan_parts(sample, 10**6, distance, 4)
        assert sum(allowance + 1 for _, allowance in parts) == distance + 1
        bits = [b for group, _ in parts for b in group]
        assert len(bits) == len(set(bits))


def test_similarity_agrees_with_plain_sets(spark):
    rng = random.Random(23)
    pairs = []
    for n in range(1500):
        one = "".join(rng.choice("abcd 一\U0001f600") for _ in range(rng.choice([1, 3, 4, 5, 6, 30, 200, 700])))
        other = list(one)
        for _ in range(rng.randrange(1 + len(one) // 30)):
            other[rng.randrange(len(one))] = "z"
        pairs.append((n, one, "".join(other) + rng.choice(["", "x"])))
    runs = [[{text[n : n + 5] for n in range(max(len(text) - 4, 1))} for text in pair[1:]] for pair in pairs]
    expected = {n for n, (one, other) in enumerate(runs) if 5 * len(one & other) >= 4 * len(one | other)}
    rows = spark.createDataFrame(pairs, "n long, one string, other string")
    assert {r["n"] for r in rows.where(lines.share_enough("one", "other")).collect()} == expected
    assert 100 < len(expected) < 1400
