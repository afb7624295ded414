"""Passages that documents share, from sparse suffix arrays.

Only suffixes at content-selected positions are kept: those whose next ``GRAM`` words have the
smallest hash among ``SPACING`` neighbours. Equal text selects equal positions, so a passage of
``least`` words has such a position early enough to leave ``core`` words after it. Suffixes are
sorted over the whole cluster by their core and the words that follow; a suffix agrees longest with
the nearest one of another document on either side. The same is done with the words before each position, nearest first. Cores
that a neighbour shares are extended by both results, and what covers at least ``least`` words is
reported, overlapping stretches as one passage.

So every passage of at least ``least`` words that two documents share is found, and every word
reported lies in a stretch of at least ``core`` words that another document has. Cores are compared
by 64-bit hashes; beyond them each word counts by one byte, so an end may be a word too far in one
case of 256. Sorting splits even a single passage that most documents share over many tasks.

Defined cases: words are separated by white space and compare in lower case; NULL, empty and short
texts share nothing; rows are documents, so repeated rows share all they have; a shared passage that
a document repeats is reported at every place; an empty table gives an empty result; other columns
are never read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm.words import mix, portions, read_words
from loomkit.session import stage_table

LEAST = 50
GRAM = 8
SPACING = 24
SUFFIX = "side string, row long, at int, key binary, part int"
SAMPLED_CHARACTERS = 15_000_000
SHARED = "side string, row long, at int, words int, lead int, trail int, task int, edge int, key binary"
# Suffixes that a task reports for its neighbours: the first and last, and the nearest to each of another row.
FIRST, NEXT, LAST, PREVIOUS = 1, 2, 3, 4


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values, by doubling."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def selected_positions(hashes: np.ndarray) -> np.ndarray:
    """Positions whose gram is the smallest in at least one of the stretches that hold it."""
    count = len(hashes) - GRAM + 1
    if count < SPACING:
        return np.empty(0, np.int64)
    grams = mix(hashes[n : n + count] for n in range(GRAM))
    edge = np.zeros(SPACING - 1, np.uint64)
    around = np.concatenate([edge, _sliding(grams, SPACING, np.minimum), edge])
    return np.flatnonzero(_sliding(around, SPACING, np.maximum) == grams)


def suffix_keys(texts: Sequence[str | None], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kept suffixes of ``texts``: number of the text, position, and two keys as bytes that sort in order.

    The keys hold the core with the words after it, and with the words before it, nearest first.
    """
    words = read_words(texts)
    core, beyond = least - SPACING + 1, np.arange(SPACING - 1)
    at = selected_positions(words.hashes)
    text = words.text_of()[at]
    fits = at + core <= words.first[text + 1]
    at, text = at[fits], text[fits]
    cores = mix(words.hashes[at + n] for n in range(core)) if len(at) else np.empty(0, np.uint64)
    # One byte per word; zero stands for the end of the text and agrees with nothing.
    short = (words.hashes % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    head = cores.astype(">u8").view(np.uint8).reshape(-1, 8)
    after, before = at[:, None] + core + beyond, at[:, None] - 1 - beyond
    after = np.where(after < words.first[text + 1][:, None], short.take(after, mode="clip"), 0) if len(at) else after
    before = np.where(before >= words.first[text][:, None], short.take(before, mode="clip"), 0) if len(at) else before
    return text, at - words.first[text], np.hstack([head, after]).astype(np.uint8), np.hstack([head, before]).astype(np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _order(side: str, key: bytes, row: int) -> bytes:
    """What suffixes are sorted by, as one value: equal keys are told apart by their rows."""
    return side[:1].encode() + key + row.to_bytes(8, "big")


def kept_suffixes(rows: DataFrame, least: int, bounds: list[bytes]) -> DataFrame:
    """The sparse suffixes of ``rows`` (``row``, ``text``), once by what follows and once by what precedes.

    ``part`` is the place of the suffix among the sorted ``bounds``.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in portions(texts):
                text, at, *keys = suffix_keys(texts[part], least)
                row = batch["row"].to_numpy()[part][text]
                for side, key in zip(("after", "before"), map(_binary, keys), strict=True):
                    place = [bisect_right(bounds, _order(side, k, r)) for k, r in zip(key.to_pylist(), row.tolist(), strict=True)]
                    columns = [pa.array([side] * len(row), pa.string()), pa.array(row), pa.array(at.astype(np.int32)), key, pa.array(place, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["side", "row", "at", "key", "part"])

    return rows.mapInArrow(suffixes, SUFFIX)


def range_bounds(rows: DataFrame, least: int, parts: int) -> list[bytes]:
    """Bounds that deal the suffixes into ``parts`` ranges of similar size.

    They come from documents of about ``SAMPLED_CHARACTERS`` in all and decide only how even the ranges are.
    """
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    share = min(1.0, SAMPLED_CHARACTERS / max(total, 1))
    sample = kept_suffixes(rows.sample(share, seed=1), least, []).select("side", "key", "row").toArrow().to_pylist()
    sample = sorted(_order(r["side"], r["key"], r["row"]) for r in sample)
    return sorted({sample[len(sample) * n // parts] for n in range(1, parts)}) if sample else []


def _agreement(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Words on which two keys agree beyond their core; -1 if the cores differ."""
    same = (one == other) & (other != 0)
    same[..., :8] = one[..., :8] == other[..., :8]
    words = np.cumprod(same[..., 8:], axis=-1).sum(axis=-1)
    return np.where(same[..., :8].all(axis=-1), words, -1)


def _keys(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def agreeing_neighbours(suffixes: DataFrame, parts: int) -> DataFrame:
    """For every suffix whose core other rows share: on how many more words (``words``) it agrees with one of them.

    Suffixes before the first, or after the last, of another row in their task have ``lead`` or ``trail``:
    their agreement with the first or last suffix of the task. Rows with an ``edge`` are the task's ends.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes that wait for the next one of another row, after the one before them if there is any.
        held, skip = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            row = batch["row"].to_numpy()
            waits = not held or row[0] == held[-1]["row"][-1].as_py()
            held.append(batch)
            if waits and (row == row[0]).all():
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            start = int(np.flatnonzero(np.diff(table["row"].to_numpy()))[-1]) + 1
            yield from rows(table, skip, start)
            held, skip = table.slice(start - 1).to_batches(), 1
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from rows(table, skip, len(table))

    def rows(table: pa.Table, begin: int, end: int) -> Iterator[pa.RecordBatch]:
        """The suffixes from ``begin`` to ``end`` that agree with another, and the task's ends if they are among them."""
        count, row, keys = len(table), table["row"].to_numpy(), _keys(table["key"].combine_chunks())
        side = np.array(table["side"].to_pylist()) == "after"
        starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        at = np.arange(begin, end)
        run = np.searchsorted(starts, at, "right") - 1
        left, right = starts[run] - 1, np.append(starts, count)[run + 1]

        def agreement(other: np.ndarray, known: np.ndarray) -> np.ndarray:
            out = np.full(len(at), -1)
            one, other = at[known], other[known]
            out[known] = np.where(side[one] == side[other], _agreement(keys[one], keys[other]), -1)
            return out

        words = np.maximum(agreement(left, left >= 0), agreement(right, right < count))
        lead = agreement(np.zeros_like(at), left < 0)
        trail = agreement(np.full_like(at, count - 1), right == count) if end == count else np.full(len(at), -1)
        ends = []
        if begin == 0:
            ends += [(FIRST, 0), *[(NEXT, n) for n in starts[1:2]]]
        if end == count:
            ends += [(LAST, count - 1), *[(PREVIOUS, n - 1) for n in starts[-1:] if n]]
        keep = np.flatnonzero((words >= 0) | (lead >= 0) | (trail >= 0))
        none = np.full(len(ends), -1)
        taken = table.take(pa.array(np.concatenate([at[keep], np.array([n for _, n in ends], np.int64)]))).combine_chunks()
        numbers = [np.concatenate([column[keep], none]) for column in (words, lead, trail)]
        numbers += [np.full(len(taken), TaskContext.get().partitionId()), np.concatenate([np.zeros(len(keep)), [edge for edge, _ in ends]])]
        key = pa.array([None] * len(keep) + [keys[n].tobytes() for _, n in ends], pa.binary())
        columns = [taken[name].combine_chunks() for name in ("side", "row", "at")] + [pa.array(column.astype(np.int32)) for column in numbers]
        table = pa.Table.from_arrays([*columns, key], names=["side", "row", "at", "words", "lead", "trail", "task", "edge", "key"])
        yield from table.combine_chunks().to_batches()

    found = suffixes.repartitionById(parts, "part").drop("part").sortWithinPartitions("side", "key", "row").mapInArrow(compare, SHARED)
    return stage_table(found, "agreeing-suffixes")


def join_edges(found: DataFrame) -> DataFrame:
    """``found`` with the comparisons between suffixes of different tasks."""
    # Four rows per task at most.
    tasks: dict[int, dict] = {}
    for r in found.where("edge > 0").collect():
        tasks.setdefault(r["task"], {})[r["edge"]] = r
    order = sorted(tasks)

    def beyond(end, others: Iterator[int], edges: tuple[int, int]) -> int:
        """Words on which the suffix ``end`` agrees with the nearest one of another row in the tasks ``others``."""
        for other in (tasks[task][edge] for task in others for edge in edges if edge in tasks[task]):
            if other["row"] != end["row"]:
                same = other["side"] == end["side"]
                return int(_agreement(np.frombuffer(end["key"], np.uint8), np.frombuffer(other["key"], np.uint8))) if same else -1
        return -1

    borders = [
        (task, beyond(tasks[task][FIRST], reversed(order[:n]), (LAST, PREVIOUS)), beyond(tasks[task][LAST], iter(order[n + 1 :]), (FIRST, NEXT)))
        for n, task in enumerate(order)
    ]
    borders = found.sparkSession.createDataFrame(borders, "task int, before_task int, after_task int")
    # In sorted order, two suffixes agree as far as both do with any between them.
    words = F.greatest("words", F.least("lead", "before_task"), F.least("trail", "after_task"))
    return found.where("edge = 0").join(F.broadcast(borders), "task").select("side", "row", "at", words.alias("words")).where("words >= 0")


def shared_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (in words, end exclusive) of passages that other rows of ``docs`` have."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ids = stage_table(numbered.select("row", "doc_id"), "document-rows")
    texts, parts = numbered.select("row", "text"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(texts, least, parts)
    found = join_edges(agreeing_neighbours(kept_suffixes(texts, least, bounds), len(bounds) + 1))
    core = least - SPACING + 1
    sides = found.groupBy("row", "at").agg(*[F.max(F.when(F.col("side") == side, F.col("words"))).alias(side) for side in ("before", "after")])
    spans = sides.select("row", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + core + F.col("after")).alias("end"))
    spans = spans.where(F.col("end") - F.col("start") >= least)
    in_text = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("start") <= reach, 0).otherwise(1)).withColumn("passage", F.sum("apart").over(in_text))
    passages = apart.groupBy("row", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return ids.join(passages, "row").select("doc_id", "start", "end")
