"""Hard negatives: for an anchor and a positive, rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors. The search prunes by coordinates. A task sorts its
rows by length and cuts them into buckets; a bucket keeps, for every coordinate, its rows sorted by that
coordinate of their direction. A score that an anchor still needs bounds the angle to it, and so the range
in which a row's coordinates must lie. The ranges of the anchor's largest coordinates are looked up in
the sorted lists and intersected; only what is left is multiplied out. Buckets of long rows come first, and
each find raises the score that is still needed.

Anchors are a stated set of queries, sent to all tasks in blocks of at most ``ANCHORS_PER_BLOCK``. A first
search over one row in ``PILOT`` finds scores that the full search can start from, so tasks report little
more than the answer. The rows themselves are never shuffled.

Defined cases: rows without id or label, without a vector, or with a NULL, infinite or undefined component
take no part, nor do rows whose scores might exceed 53 bits; vectors of different sizes do not meet; equal
rows count as one; ties go to the smaller id; a zero vector scores zero; an empty table gives no rows;
other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stage_table

SCALE = 256
ANCHORS_PER_BLOCK = 20_000
ROWS_PER_SORT = 1 << 16
ROWS_PER_BUCKET = 1 << 13
PILOT = 16
NEGATIVES = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long", "negative_score": "long"}
# Coordinates of an anchor whose ranges are looked up.
FOCUS = 4
# Room for rounding in angles and coordinates.
SLACK = 1e-7
FOUND = "anchor long, target int, id long, score long"


def whole_vectors(rows: DataFrame, id: Column, label: Column, vector: Column) -> DataFrame:
    """``id``, ``label`` and ``vector`` with every component as ``floor(SCALE * x)``, of the rows that take part."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = id.isNotNull() & label.isNotNull() & (F.size(vector) > 0) & sound
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    whole = rows.where(usable).select(id.cast("long").alias("id"), label.cast("long").alias("label"), scaled.alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return whole.where(length <= float(1 << 53))


class Anchors(NamedTuple):
    """Anchors of one vector size, each with targets: ranges of scores from ``low`` to ``high``."""

    number: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


class Bucket:
    """Rows of similar length with a sorted list of every coordinate of their directions."""

    def __init__(self, id: np.ndarray, label: np.ndarray, vector: np.ndarray, length: np.ndarray):
        self.id, self.label, self.vector = id, label, vector
        self.longest, self.shortest = length[0], length[-1]
        self.direction = (vector / np.maximum(length, 1)[:, None]).T.copy()
        self.order = np.argsort(self.direction, axis=1)
        self.sorted = np.take_along_axis(self.direction, self.order, axis=1)

    def candidates(self, unit: np.ndarray, size: np.ndarray, needed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each anchor (direction and length) that may reach its ``needed`` score: its number and the rows left."""
        product = size * np.where(needed > 0, self.longest, self.shortest)
        cosine = np.where(product > 0, needed / np.maximum(product, 1e-300), np.where(needed > 0, 2.0, -1.0))
        live = np.flatnonzero(cosine <= 1 + SLACK)
        focus = np.argsort(-np.abs(unit[live]), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(cosine[live], -1, 1))[:, None] + SLACK
        own = np.arccos(np.clip(np.take_along_axis(unit[live], focus, axis=1), -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        start, end = np.empty(focus.shape, np.int64), np.empty(focus.shape, np.int64)
        for axis in np.unique(focus):
            here = focus == axis
            start[here] = np.searchsorted(self.sorted[axis], low[here], "left")
            end[here] = np.searchsorted(self.sorted[axis], high[here], "right")
        best = np.argmin(end - start, axis=1)
        for n, anchor in enumerate(live.tolist()):
            rows = self.order[focus[n, best[n]], start[n, best[n]] : end[n, best[n]]]
            for k, axis in enumerate(focus[n]):
                if k != best[n] and len(rows):
                    value = self.direction[axis, rows]
                    rows = rows[(value >= low[n, k]) & (value <= high[n, k])]
            if len(rows):
                yield anchor, rows


def search(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], anchors: Anchors, same: bool, k: int) -> Iterator[tuple]:
    """The first ``k`` of ``rows`` (ids, labels, vectors) for every target of every anchor."""
    id, label, vector = (np.concatenate(column) for column in zip(*rows, strict=True))
    length = _lengths(vector)
    order = np.argsort(-length, kind="stable")
    size = _lengths(anchors.vector)
    unit = anchors.vector / np.maximum(size, 1)[:, None]
    score = np.full((*anchors.low.shape, k), -np.inf)
    found = np.zeros(score.shape, np.int64)
    for at in range(0, len(order), ROWS_PER_BUCKET):
        own = order[at : at + ROWS_PER_BUCKET]
        bucket = Bucket(id[own], label[own], vector[own], length[own])
        needed = np.maximum(anchors.low, score[:, :, -1])
        for anchor, left in bucket.candidates(unit, size, needed.min(axis=1)):
            fits = ((bucket.label[left] == anchors.label[anchor]) == same) & (bucket.id[left] != anchors.id[anchor])
            left = left[fits]
            products = bucket.vector[left] @ anchors.vector[anchor]
            for target in np.flatnonzero(np.isfinite(anchors.high[anchor]) | same):
                new = (products >= needed[anchor, target]) & (products <= anchors.high[anchor, target])
                if not new.any():
                    continue
                scores = np.concatenate([score[anchor, target], products[new]])
                ids = np.concatenate([found[anchor, target], bucket.id[left[new]]])
                first = np.lexsort((ids, -scores))
                scores, ids = scores[first], ids[first]
                single = np.concatenate([[True], (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])]) & (scores > -np.inf)
                kept = min(k, int(single.sum()))
                score[anchor, target, :kept], found[anchor, target, :kept] = scores[single][:kept], ids[single][:kept]
    for anchor, target, n in zip(*np.nonzero(score > -np.inf), strict=True):
        yield anchors.number[anchor], target, found[anchor, target, n], score[anchor, target, n]


def _as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _search_all(rows: DataFrame, anchors: list[Anchors], same: bool, k: int) -> DataFrame:
    """Rows of ``FOUND``: the first ``k`` finds of every task for every target."""
    sent = {block.vector.shape[1]: block for block in anchors}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def report(size: int) -> pa.RecordBatch:
            out = list(search(held.pop(size), sent[size], same, k))
            columns = zip(*out, strict=True) if out else ([],) * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(column, dtype=kind)) for column, kind in zip(columns, ("i8", "i4", "i8", "i8"), strict=True)], names=["anchor", "target", "id", "score"]
            )

        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in sent:
                    continue
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, len(part), ROWS_PER_SORT):
                    cut = part.slice(at, ROWS_PER_SORT)
                    held.setdefault(size, []).append((cut["id"].to_numpy(), cut["label"].to_numpy(), _as_matrix(cut["vector"], size)))
                    if sum(len(own[0]) for own in held[size]) >= ROWS_PER_SORT:
                        yield report(size)
        for size in list(held):
            yield report(size)

    return rows.mapInArrow(find, FOUND)


def first_matches(rows: DataFrame, anchors: list[Anchors], same: bool, k: int) -> DataFrame:
    """Per target of ``anchors`` the first ``k`` rows of the same label, or of other labels, with their ``rank``."""
    best = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), F.asc("id"))

    def ranked(part: DataFrame, blocks: list[Anchors]) -> DataFrame:
        return _search_all(part, blocks, same, k).withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k).distinct()

    last = ranked(rows.where(F.pmod(F.xxhash64("id"), F.lit(PILOT)) == 0), anchors).where(F.col("rank") == k).toPandas()
    raised = []
    for block in anchors:
        own, low = last[last["anchor"].isin(block.number)], block.low.copy()
        place = np.searchsorted(block.number, own["anchor"]), own["target"].to_numpy()
        low[place] = np.maximum(low[place], own["score"])
        raised.append(block._replace(low=low))
    return ranked(rows, raised)


def _blocks(anchors: pd.DataFrame) -> list[Anchors]:
    """``anchors`` by the size of their vectors, each with one target that takes any score."""
    out = []
    for _, own in anchors.groupby(anchors["vector"].map(len)):
        vector = np.stack(own["vector"].to_numpy()).astype(float)
        any_score = np.full((len(own), 1), np.inf)
        out.append(Anchors(own.index.to_numpy(), own["id"].to_numpy(), own["label"].to_numpy(), vector, -any_score, any_score))
    return out


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, anchors_per_block: int = ANCHORS_PER_BLOCK
) -> DataFrame:
    """For every anchor and each of its ``positives``, the first ``negatives`` in reach of the positive's score.

    ``rows`` come from ``whole_vectors``; ``is_anchor`` tells which of them are anchors. Positives are the
    anchor's highest-scoring rows of the same label. A negative has another label and a score of at least
    ``least_percent`` of the positive's score, but no more than it.
    """
    spark = rows.sparkSession
    rows = stage_table(rows, "whole-vectors")
    anchors = stage_table(rows.where(is_anchor).distinct(), "anchors")
    blocks = max(1, -(-anchors.count() // anchors_per_block))
    parts = []
    for block in range(blocks):
        # A block has a bounded number of anchors, whatever the size of the table.
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values(["id", "label"]).reset_index(drop=True)
        if chosen.empty:
            continue
        wide = _blocks(chosen)
        found = first_matches(rows, wide, True, positives).toPandas().sort_values(["anchor", "rank", "id"])
        found["target"] = found.groupby("anchor").cumcount().astype("int32")
        narrow = []
        for own in wide:
            of_block = found[found["anchor"].isin(own.number)]
            low, high = np.full((len(own.number), positives), np.inf), np.full((len(own.number), positives), -np.inf)
            place, score = (np.searchsorted(own.number, of_block["anchor"]), of_block["target"].to_numpy()), of_block["score"].to_numpy()
            low[place], high[place] = -(-score * least_percent // 100), score
            narrow.append(own._replace(low=low, high=high))
        found["anchor_id"] = chosen["id"].to_numpy()[found["anchor"]]
        asked = found[["anchor", "target", "anchor_id", "id", "score"]].to_numpy(dtype=np.int64).tolist()
        asked = spark.createDataFrame(asked, "anchor long, target long, anchor_id long, positive_id long, positive_score long")
        near = first_matches(rows, narrow, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        parts.append(stage_table(near.join(F.broadcast(asked), ["anchor", "target"]).select(*NEGATIVES), "negatives"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in NEGATIVES.items()))
