"""Phrases whose words go together, mined in two passes over the texts.

The first pass finds what could be frequent. Every run of one to four words is hashed, and the hash
range is cut into parts. Each task sums up its runs per part as short fingerprints with counters; the
summaries of a part are merged as Misra and Gries do: when there are more counters than its capacity,
all are lowered by the largest count that does not fit. With a capacity above the part's runs divided by
the least count, no run that is frequent enough can lose its counter, and no task holds more than that.

The second pass counts exactly. The surviving fingerprints are a bit map of at most ``MOST_BITS`` bits,
sent to all tasks, which count the runs that it lets pass, and hand on one row of counts per part. A map
that fills up lets more runs pass, which the exact counts then remove; it never loses one.

A phrase of two to four words is scored by its weakest cut: twice its count as a share of how often both
sides occur, in millionths. Phrases that mostly occur inside a longer one are left out.

Defined cases: a NULL text is empty; a NULL language is ``und``; repeated rows count again; white space
between words and the case of A to Z do not matter; ties end with the first phrase by code point; an
empty table gives no phrases; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.words import Words, byte_set, mix, portions, read_words
from loomkit.session import stage_table

LONGEST = 4
LEAST = 30
# A longer phrase replaces one of which it makes up this many percent.
INSIDE = 80
# Marks between pieces count as line ends; phrases do not cross them.
_PIECES = bytes.maketrans(b".,;:!?", b"\n" * 6)
_LINE_ENDS = byte_set(b"\n\x0b\f\r")
MOST_BITS = 1 << 29
RUNS_PER_PART = 1 << 24
# Counters per part, as a multiple of what the guarantee needs: the more, the fewer rare runs survive.
SPARE = 8
HELD_RUNS = 1 << 22
HELD_PHRASES = 1_000_000
SUMMARY = "part int, mass long, prints binary, counts binary"
BLOCK = "part int, lang array<string>, phrase array<string>, a array<long>"
BLOCK_COLUMNS = ["part", "lang", "phrase", "a"]


def _runs(texts: list[str | None], langs: list[str]) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of ``texts``, and for each length the first words and the hashes of all runs within pieces."""
    words = read_words([(text or "").encode("utf-8", "replace").translate(_PIECES).decode() for text in texts])
    ends = np.cumsum(_LINE_ENDS[words.raw])
    begins = np.ones(len(words.hashes), dtype=bool)
    begins[1:] = ends[words.starts[1:]] > ends[words.lasts[:-1]]
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    piece = np.cumsum(begins)
    own = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], dtype=np.uint64)[words.text_of()]
    runs = []
    for size in range(1, LONGEST + 1):
        count = max(len(piece) - size + 1, 0)
        at = np.flatnonzero(piece[:count] == piece[size - 1 :])
        runs.append((at, mix([own[at], *[words.hashes[at + n] for n in range(size)]]) if len(at) else np.empty(0, np.uint64)))
    return words, runs


def _summaries(docs: DataFrame, part_bits: int) -> DataFrame:
    """Rows of ``SUMMARY``: per part the number of runs (without ``prints``), and their fingerprints with counts."""

    def rows(hashes: np.ndarray) -> pd.DataFrame:
        hashes, counts = np.unique(hashes, return_counts=True)
        bounds = np.searchsorted(hashes >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1))
        prints = (hashes << np.uint64(part_bits) >> np.uint64(32)).astype("<u4")
        out = []
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            held = slice(bounds[part], bounds[part + 1])
            out.append((part, int(counts[held].sum()), None, None))
            out.append((part, 0, prints[held].tobytes(), counts[held].astype("<u4").tobytes()))
        return pd.DataFrame(out, columns=["part", "mass", "prints", "counts"])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for portion in portions(batch["text"]):
                held += [hashes for _, hashes in _runs(batch["text"].iloc[portion].tolist(), batch["lang"].iloc[portion].tolist())[1]]
                size += sum(map(len, held[-LONGEST:]))
                if size > HELD_RUNS:
                    yield rows(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield rows(np.concatenate(held))

    return docs.mapInPandas(summarise, SUMMARY)


def merge_counters(prints: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One summary of at most ``capacity`` counters from those of several, and by how much it lowered them."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    prints, counts = prints[starts], np.add.reduceat(counts, starts)
    if len(prints) <= capacity:
        return prints, counts, 0
    cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    kept = counts > cut
    return prints[kept], counts[kept] - cut, cut


def _frequent_bits(summaries: DataFrame, parts: int, bits_per_part: int, least: int) -> DataFrame:
    """``part`` and ``bits``: a map of the fingerprints that may occur ``least`` times."""

    def survivors(prints: list[np.ndarray], counts: list[np.ndarray], lowered: int) -> bytes:
        bits = np.zeros(bits_per_part, dtype=bool)
        may = np.concatenate(counts) + lowered >= least
        bits[np.concatenate(prints)[may].astype(np.int64) * bits_per_part >> 32] = True
        return np.packbits(bits).tobytes()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, capacity, mass, lowered, held, prints, counts = None, 0, 0, 0, 0, [], []

        def settle() -> None:
            nonlocal prints, counts, held, lowered
            one, other, cut = merge_counters(np.concatenate(prints), np.concatenate(counts), capacity)
            prints, counts, held, lowered = [one], [other], len(one), lowered + cut

        def finish() -> pa.RecordBatch:
            settle()
            return pa.RecordBatch.from_pydict({"part": pa.array([own], pa.int32()), "bits": pa.array([survivors(prints, counts, lowered)], pa.binary())})

        for batch in batches:
            for part, more, new, n in zip(*[batch[c] for c in ("part", "mass", "prints", "counts")], strict=True):
                if part.as_py() != own:
                    if prints:
                        yield finish()
                    own, mass, lowered, held, prints, counts = part.as_py(), 0, 0, 0, [], []
                # A part's numbers of runs come first, so its capacity is known before it is needed.
                mass += more.as_py()
                capacity = SPARE * mass // least + 1
                if new.is_valid:
                    prints.append(np.frombuffer(new.as_buffer(), "<u4"))
                    counts.append(np.frombuffer(n.as_buffer(), "<u4").astype(np.int64))
                    held += len(prints[-1])
                    if held > 2 * capacity + HELD_RUNS // 4:
                        settle()
        if prints:
            yield finish()

    in_order = summaries.repartition(parts, "part").sortWithinPartitions("part", F.col("prints").isNotNull())
    return in_order.mapInArrow(merge, "part int, bits binary")


def frequent_runs(docs: DataFrame, least: int, part_bits: int | None = None) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``a`` of all runs of one to four words that occur ``least`` times.

    A row without ``phrase`` has the number of all words of its language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # A word takes two characters at least, and begins at most one run of each length.
    most = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    most = most * LONGEST // 2
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_bits = part_bits or max(tasks - 1, most // RUNS_PER_PART, 1).bit_length()
    map_bits = max(min(4 * most // least, MOST_BITS) - 1, 8 << part_bits).bit_length()
    found = _frequent_bits(_summaries(docs, part_bits), 1 << part_bits, 1 << (map_bits - part_bits), least)
    bits = np.zeros(1 << (map_bits - 3), dtype=np.uint8).reshape(1 << part_bits, -1)
    for part, own in found.toPandas().itertuples(index=False):
        bits[part] = np.frombuffer(own, np.uint8)
    sent = spark.sparkContext.broadcast(bits.reshape(-1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed, held, words_of = sent.value, HeldRuns(part_bits), {}
        for batch in batches:
            all_texts, all_langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for portion in portions(all_texts):
                langs = all_langs[portion]
                words, runs = _runs(all_texts[portion], langs)
                for lang, n in zip(langs, np.diff(words.first).tolist(), strict=True):
                    words_of[lang] = words_of.get(lang, 0) + n
                passed, first, last = [], [], []
                for size, (at, hashes) in enumerate(runs):
                    place = hashes >> np.uint64(64 - map_bits)
                    own = allowed[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128 > 0
                    passed.append(hashes[own])
                    first.append(at[own])
                    last.append(at[own] + size)
                held.add(words, langs, np.concatenate(passed), np.concatenate(first), np.concatenate(last))
                if len(held.names) > HELD_PHRASES:
                    yield from held.blocks()
                    held = HeldRuns(part_bits)
        yield from held.blocks()
        if words_of:
            part = [xxhash.xxh64_intdigest(lang) >> (64 - part_bits) for lang in words_of]
            columns = [pa.array(part, pa.int32()), *[pa.array([[value] for value in own]) for own in (words_of, [""] * len(part), words_of.values())]]
            yield pa.RecordBatch.from_arrays(columns, names=BLOCK_COLUMNS)

    blocks = docs.mapInArrow(count, BLOCK).repartition(1 << part_bits, "part").sortWithinPartitions("part")
    counted = blocks.mapInArrow(lambda batches: _add_blocks(batches, least), "lang string, phrase string, a long")
    counts = stage_table(counted.withColumn("phrase", F.nullif("phrase", F.lit(""))), "phrase-counts")
    sent.destroy()
    return counts


class HeldRuns:
    """Exact counts of the runs that one task has met, told apart by their hashes."""

    def __init__(self, part_bits: int):
        self.part_bits = part_bits
        self.hashes, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)  # in order of hashes
        self.counts = np.empty(0, np.int64)  # by number, as are the names and languages
        self.names: list[bytes] = []
        self.langs: list[str] = []

    def add(self, words: Words, langs: list[str], hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Count runs given by hash, first word and last word; ``langs`` are those of the texts of ``words``."""
        hashes, place, counts = np.unique(hashes, return_index=True, return_counts=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        known[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] == hashes[at < len(self.hashes)]
        self.counts[self.number[at[known]]] += counts[known]
        place = place[~known]
        raw, text = words.raw.tobytes().lower(), words.text_of()[first[place]].tolist()
        spans = zip(words.starts[first[place]].tolist(), (words.lasts[last[place]] + 1).tolist(), strict=True)
        self.number = np.insert(self.number, at[~known], len(self.names) + np.arange(len(place)))
        self.hashes = np.insert(self.hashes, at[~known], hashes[~known])
        self.counts = np.concatenate([self.counts, counts[~known]])
        self.names += [b" ".join(raw[start:end].split()) for start, end in spans]
        self.langs += [langs[n] for n in text]

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Rows of ``BLOCK``: all runs of a part in one row."""
        parts, starts = np.unique(self.hashes >> np.uint64(64 - self.part_bits), return_index=True)
        starts = np.append(starts, len(self.hashes))
        for n, part in enumerate(parts.tolist()):
            own = self.number[starts[n] : starts[n + 1]].tolist()
            lists = [self.langs[k] for k in own], [self.names[k].decode("utf-8", "replace") for k in own], self.counts[own]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([values]) for values in lists]], names=BLOCK_COLUMNS)


def _add_blocks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The runs of ``BLOCK`` rows, in order of parts, that occur ``least`` times; empty phrases always stay."""
    own, held, size, merged = None, [], 0, 0

    def total() -> pa.Table:
        return pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("a", "sum")]).rename_columns(["lang", "phrase", "a"])

    def frequent() -> list[pa.RecordBatch]:
        found = total()
        return found.filter(pc.or_(pc.greater_equal(found["a"], least), pc.equal(found["phrase"], ""))).to_batches()

    for batch in batches:
        parts = batch["part"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(parts) else []
        for start, end in zip(starts, [*starts[1:], len(parts)], strict=True):
            if held and parts[start] != own:
                yield from frequent()
                held, size, merged = [], 0, 0
            own = parts[start]
            held.append(pa.table({name: batch[name].slice(start, end - start).flatten() for name in BLOCK_COLUMNS[1:]}))
            size += len(held[-1])
            if size > 2 * merged + HELD_RUNS // 4:
                held = [total()]
                size = merged = len(held[0])
    if held:
        yield from frequent()


def _part(words: Column | str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = 2000, part_bits: int | None = None) -> DataFrame:
    """The ``top`` phrases per language of ``docs`` (``lang``, ``text``) with rank, counts and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest cut, ``n`` the words of the language.
    """
    counts = frequent_runs(docs, least, part_bits)
    runs = counts.where("phrase IS NOT NULL")
    phrases = runs.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    size = F.size("words")
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("left"), _part("words", F.col("k") + 1, size).alias("right"))
    sides = cut.join(runs.toDF("lang", "left", "l"), ["lang", "left"]).join(runs.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals, because the product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(19, 0)) div (l + r)")
    scored = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _part("words", at, n))))
    within = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = scored.join(within, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(19, 0)) < {INSIDE} * CAST(a AS DECIMAL(19, 0))"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counts.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
