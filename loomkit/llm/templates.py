"""Benchmark questions inside documents, also with other numbers, names and units.

Texts are reduced to templates: lower-case words without punctuation, in which numbers, names
(capitalised words within a sentence) and units after a number become typed placeholders. Five-word
windows of these templates are joined by hash. A document holds a question when at least 80% of
the question's windows occur in it at matching places and the values behind the placeholders agree:
wherever the question repeats a value, the document repeats its own value for it.

What counts as a name depends on capitals and on what stands before a word. So windows also match by
their plain lower-case words, and a copy counts in full whatever its case and surroundings.

The benchmark's window hashes are sent to the scan in blocks of a fixed largest size, so documents
give up only windows that some question has, whatever the size of either side.

Defined cases: NULL and empty texts match nothing; questions under five words, or with no window
of at least two plain words, are too general to be found; repeated questions are reported each;
repeated documents are reported once; equal ids with different texts are told apart; empty tables
give an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.words import byte_set, mix, portions, read_words
from loomkit.session import stage_table

WINDOW = 5
SHARE = 0.8
PLAIN_WORDS = 2
# Hits may shift by half of this many words against the question: room for inserted words.
BAND = 16
BLOCK = 2_000_000
# Words that measure something when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal ms s sec min h hr hrs day days week weeks month months year years "
    "second seconds minute minutes hour hours metre metres meter meters kilometre kilometres kilometer kilometers mile miles "
    "gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters percent dollar dollars euro euros cent cents "
    "degree degrees c f kb mb gb tb hz khz mhz ghz w kw v a j kj cal kcal"
)
_UNIT_HASHES = read_words([UNITS]).hashes
NUMBER, NAME, UNIT = 1, 2, 3
_DIGITS, _CAPITALS, _MARKS = byte_set(b"0123456789"), byte_set(ascii_uppercase.encode()), byte_set(b".!?:\n")
_LETTERS = byte_set((digits + ascii_letters).encode()) | (np.arange(256) > 127)


def template_windows(texts: Sequence[str | None], questions: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows as templates and, where that differs, as plain words: number of the text, start, hash, word values.

    Templates need enough plain words. Of ``questions``, only windows with such a template are given, and
    only placeholders have values.
    """
    words = read_words(texts, _LETTERS)
    count = len(words.hashes) - WINDOW + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((0, WINDOW), np.uint64)
    number = _DIGITS[words.raw[words.starts]]
    capitals = np.add.reduceat(_CAPITALS[words.raw[_LETTERS[words.raw]]], np.cumsum(words.counted) - words.counted, dtype=np.int64)
    marks = np.cumsum(_MARKS[words.raw])
    begins = np.ones(len(number), dtype=bool)
    begins[1:] = marks[words.starts[1:]] > marks[words.lasts[:-1]]
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    name = _CAPITALS[words.raw[words.starts]] & (capitals == 1) & (words.counted > 1) & ~begins
    unit = np.zeros(len(number), dtype=bool)
    after = np.flatnonzero(number[:-1] & ~begins[1:]) + 1
    unit[after] = np.isin(words.hashes[after], _UNIT_HASHES)
    # Values keep clear of the placeholders and of zero, which stands for a plain word.
    value = words.hashes | np.uint64(8)
    template = np.select([number, unit, name], [np.uint64(NUMBER), np.uint64(UNIT), np.uint64(NAME)], value)
    slot = np.where(template == value, np.uint64(0), value)
    hashes, copied = (mix(words_as[n : n + count] for n in range(WINDOW)) for words_as in (template, value))
    plain = np.concatenate([[0], np.cumsum(slot == 0)])
    text = words.text_of()
    inside = text[:count] == text[WINDOW - 1 :]
    typed = inside & (plain[WINDOW:] - plain[:-WINDOW] >= PLAIN_WORDS)
    as_words = (typed if questions else inside) & ~(typed & (copied == hashes))
    at = np.concatenate([np.flatnonzero(typed), np.flatnonzero(as_words)])
    values = np.lib.stride_tricks.sliding_window_view(slot if questions else value, WINDOW)[at]
    return text[at], at - words.first[text[at]], np.concatenate([hashes[typed], copied[as_words]]), values


def _find_windows(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """Rows ``id``, ``text_key``, ``at``, ``window`` and ``slots``; only ``wanted`` hashes if given."""
    wanted = None if wanted is None else texts.sparkSession.sparkContext.broadcast(np.sort(wanted))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if wanted is not None:
            listed = wanted.value
            likely = np.zeros(1 << 20, dtype=bool)
            likely[listed >> np.uint64(44)] = True
        for batch in batches:
            for part in portions(batch["text"]):
                text, at, hashes, slots = template_windows(batch["text"].iloc[part].tolist(), wanted is None)
                if wanted is not None:
                    maybe = np.flatnonzero(likely[hashes >> np.uint64(44)])
                    place = np.searchsorted(listed, hashes[maybe])
                    maybe = maybe[listed[np.minimum(place, len(listed) - 1)] == hashes[maybe]]
                    text, at, hashes, slots = text[maybe], at[maybe], hashes[maybe], slots[maybe]
                if not len(text):
                    continue
                rows = batch[["id", "text_key"]].iloc[part].take(text)
                yield rows.assign(at=at, window=hashes.view(np.int64), slots=list(np.ascontiguousarray(slots).view(np.int64)))

    return texts.mapInPandas(windows, "id long, text_key long, at long, window long, slots array<long>")


def _texts(table: DataFrame, id_col: str) -> DataFrame:
    return table.select(F.col(id_col).cast("long").alias("id"), F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")


def find_questions(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text_key``) and a question (``item_id``) that it holds.

    ``windows`` of the question's ``item_windows`` were found; ``changed`` tells whether the
    document has other values than the question behind the placeholders.
    """
    spark = docs.sparkSession
    listed = stage_table(_find_windows(_texts(benchmark, "item_id"), None), "question-windows")
    items = listed.groupBy("id", "text_key").agg(F.count_distinct("at").alias("item_windows"))
    questions = stage_table(
        listed.join(items, ["id", "text_key"]).select(
            "window", F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), "item_windows"
        ),
        "questions",
    )
    hashes = questions.select("window").distinct()
    blocks = max(1, -(-hashes.count() // BLOCK))
    hits = None
    for block in range(blocks):
        wanted = hashes.where(F.pmod("window", F.lit(blocks)) == block).toPandas()["window"].to_numpy(np.int64).view(np.uint64)
        if len(wanted):
            found = _find_windows(_texts(docs, "doc_id"), wanted)
            hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = spark.createDataFrame([], "id long, text_key long, at long, window long, slots array<long>")
    shift = F.col("at") - F.col("item_at")
    near = F.floor(shift / (BAND // 2))
    # Each hit counts in two overlapping bands, so nearby shifts always meet in one of them. It also counts among
    # the hits with its very shift, where a question of the same template right beside it cannot contradict it.
    bands = [F.struct(F.lit(exact).alias("exact"), at.alias("at")) for exact, at in ((False, near), (False, near + 1), (True, shift))]
    banded = hits.join(questions, "window").withColumn("band", F.explode(F.array(*bands)))
    behind = F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0)
    group = ["id", "text_key", "item_id", "item_key", "item_windows", "band"]
    matched = banded.groupBy(*group).agg(
        F.count_distinct("item_at").alias("windows"), F.array_distinct(F.flatten(F.collect_set(behind))).alias("pairs")
    )
    asked = F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["item_slots"])))
    fits = (F.col("windows") >= share * F.col("item_windows")) & (F.size("pairs") - asked <= (1 - share) * asked)
    changed = F.exists("pairs", lambda pair: pair["item_slots"] != pair["slots"])
    return (
        matched.where(fits)
        .groupBy(F.col("id").alias("doc_id"), "text_key", "item_id", "item_windows")
        .agg(F.max("windows").alias("windows"), F.min(changed).alias("changed"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark question, all columns kept as they are."""
    held = find_questions(docs, benchmark).select(F.col("doc_id").alias("held_id"), F.col("text_key").alias("held_key")).distinct()
    same = F.xxhash64(docs["text"]).eqNullSafe(F.col("held_key")) & docs["doc_id"].eqNullSafe(F.col("held_id"))
    return docs.join(stage_table(held, "contaminated"), same, "left_anti")
