"""Near-duplicate texts by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint has a bit set where over half of the text's shingle hashes have it. Two texts are
linked when their fingerprints differ in few bits; a component is all that links connect.

Fingerprints are compared once each, however many texts share them. Their bits are dealt into
parts, correlated bits together, and every part gets its own allowance of differing bits. If the
allowances plus one each sum to the distance plus one, any linked pair agrees within the allowance
on at least one part. A dynamic programme picks the allowances that give the fewest estimated
candidates. Only that choice rests on a sample; the links found are complete whatever it is.

A fingerprint is probed under every part key that allows for the part's differing bits. Keys
shared by few fingerprints are compared pair by pair. Where many share a key, comparing pairs
would grow with the square of the group, so those fingerprints meet at the values halfway between
them instead, which links exactly the same fingerprints in linear work.

Defined cases: a NULL text counts as empty; texts without words have fingerprint zero and link
like any other; repeated rows share their fingerprint; NULL ids are ignored as component names
unless a component has no other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.llm.graph import connected_components
from loomkit.session import stage_table

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 14


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(tokens) > words:
        starts, ends = starts[: 1 - words or None], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def simhash_column(text: Column, words: int = 3) -> Column:
    @F.pandas_udf(T.LongType())
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into ``parts`` groups of near-equal size, correlated bits together."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(axis=0)
    spread = np.maximum(np.sqrt((centred**2).sum(axis=0)), 1e-9)
    tied = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        while len(group) < -(-len(free | set(group)) // left):
            rest = sorted(free - set(group))
            group.append(max(rest, key=lambda b: (tied[b, group].sum(), -b)))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """Allowed differing bits per part (-1: the part is not probed) at the least total cost.

    ``costs[i][a]`` is the estimated work of part ``i`` with allowance ``a``; the allowances plus
    one each sum to ``distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (total + (cost[more - 1] if more else 0.0), [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[distance + 1][1]


def plan_parts(sample: list[int], total: int, distance: int, max_parts: int) -> list[tuple[list[int], int]]:
    """The bit groups to probe with their allowances, for ``total`` fingerprints like ``sample``."""
    prints, total = np.array(sample or [0], dtype=np.int64).view(np.uint64), max(total, 1)
    plans = []
    for parts in range(1, max_parts + 1):
        groups = group_bits(prints, parts)
        costs = []
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            apart = np.bitwise_count((prints[:, None] ^ prints[None, :]) & mask)
            at = [(apart <= a).sum() - len(prints) for a in range(distance + 1)]
            keys = [sum(1 for _ in combinations(group, a)) for a in range(distance + 1)]
            # Pairs seen in the sample say how skewed a part is; its width says what chance adds.
            chance = [sum(keys[: a + 1]) / 2.0 ** len(group) for a in range(distance + 1)]
            costs.append([total * keys[a] + total**2 / 2 * (at[a] / max(len(prints), 1) ** 2 + chance[a]) for a in range(distance + 1)])
        chosen = allocate(costs, distance)
        plans.append((sum(c[a] for c, a in zip(costs, chosen, strict=True) if a >= 0), parts, list(zip(groups, chosen, strict=True))))
    return [(group, a) for group, a in min(plans)[2] if a >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def probe_keys(value: Column, parts: list[tuple[list[int], int]]) -> Column:
    """All ``(probe, bits)`` keys of a fingerprint. Those that agree within an allowance share one."""
    keys = []
    for group, allowance in parts:
        for skipped in combinations(group, allowance):
            mask = sum(1 << b for b in group if b not in skipped)
            keys.append(F.struct(F.lit(len(keys)).alias("probe"), value.bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return F.array(*keys)


def halfway_keys(value: Column, distance: int) -> Column:
    """Values within half of ``distance`` bits; fingerprints share one exactly if they are linked.

    An odd distance has no middle value: there each key also leaves one bit open.
    """
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    if distance % 2 == 0:
        return F.array(*[F.struct(F.lit(-1).alias("probe"), value.bitwiseXOR(F.lit(_signed(f))).alias("bits")) for f in flips])
    return F.array(
        *[
            F.struct(F.lit(-1 - b).alias("probe"), value.bitwiseXOR(F.lit(_signed(f))).bitwiseAND(F.lit(_signed(~(1 << b) & (1 << BITS) - 1))).alias("bits"))
            for f in flips
            for b in range(BITS)
        ]
    )


def fingerprint_links(prints: DataFrame, distance: int, sample_size: int = 2048, max_parts: int = 4, pairwise: int = 32) -> DataFrame:
    """Links ``a``, ``b`` that connect every two values of ``prints.fingerprint`` within ``distance``.

    ``prints`` holds each value once. ``sample_size`` values guide the choice of parts. Up to
    ``pairwise`` values under one key are compared in pairs, more by halfway values.
    """
    total = prints.count()
    sample = [r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_size).collect()]
    parts = plan_parts(sample, total, distance, max_parts)
    probes = prints.select("fingerprint", F.explode(probe_keys(F.col("fingerprint"), parts)).alias("key"))
    sizes = stage_table(probes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "probe-sizes")
    shared = probes.join(sizes, "key")
    few = shared.where(F.col("n") <= pairwise).groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
    pairs = few.select("values", F.explode("values").alias("a")).select(
        "a", F.explode(F.filter("values", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= distance))).alias("b")
    )
    crowd = shared.where(F.col("n") > pairwise).select("fingerprint").distinct()
    halfway = crowd.select("fingerprint", F.explode(halfway_keys(F.col("fingerprint"), distance)).alias("key"))
    # At most as many values meet at a halfway key as lie within half the distance of it.
    met = halfway.groupBy("key").agg(F.collect_set("fingerprint").alias("values")).where(F.size("values") > 1)
    chained = met.select(F.array_min("values").alias("a"), F.explode("values").alias("b")).where("a < b")
    return pairs.union(chained).distinct()


def _components(values: DataFrame, distance: int) -> DataFrame:
    """``values``, one row per ``fingerprint``, with the ``component`` of each."""
    values = stage_table(values, "simhash-values")
    found = connected_components(fingerprint_links(values, distance)).withColumnRenamed("node", "fingerprint")
    return values.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``fingerprint`` and the ``component_id`` it belongs to.

    ``component_id`` is the smallest ``doc_id`` among all texts that links of at most ``distance``
    differing bits connect, the text itself included.
    """
    prints = stage_table(
        docs.select(F.col(id_col).alias("doc_id"), simhash_column(F.col(text_col), words).alias("fingerprint")), "simhashes"
    )
    grouped = _components(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance)
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage_table(grouped.join(names, "component").select("fingerprint", "component_id"), "simhash-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each component, all columns kept as they are.

    The row with the smallest id stays, NULL ids last. Rows go by id and text, so ids that are missing or name
    several texts do not matter; of rows that repeat both, one stays.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    id, text = F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`")
    key = F.struct(id.isNull().alias("unnamed"), id.alias("id"), F.xxhash64(text).alias("text"))
    prints = stage_table(rows.select(key.alias("key"), simhash_column(text, words).alias("fingerprint")), "simhashes")
    grouped = _components(prints.select("fingerprint").distinct(), distance)
    named = stage_table(prints.join(grouped, "fingerprint").groupBy("component", "key").agg(F.count("*").alias("n")), "simhash-rows")
    first = named.groupBy("component").agg(F.min("key").alias("first"))
    known = named.join(first, "component").withColumn("stays", F.col("key") == F.col("first"))
    # Most rows stay and are alone, so only the others are looked up and the texts are not moved.
    marked = stage_table(known.where("NOT stays OR n > 1").select(F.col("key").alias("marked"), "stays"), "simhash-marks")
    looked_up = rows.join(marked, key.eqNullSafe(F.col("marked")), "left")
    repeated = looked_up.where("stays").dropDuplicates(["marked"])
    return looked_up.where("marked IS NULL").union(repeated).select("doc.*")
