"""Lines that say nearly the same, of which one is kept.

Equal lines are one. Each distinct line gets a MinHash signature of all its character shingles.
Lines that agree on a whole band of the signature are candidates, as 99.5% of the pairs at the least
similarity do and more of the others. Candidates that agree on too little of the whole signature are
left out before any text is read; of the pairs at the least similarity, 99.8% pass. The rest count as
similar when at least 80% of all their shingles are common (exact Jaccard similarity). Similar lines
are joined into components; the first line of a component stays. Shingles are read in Arrow batches, once
per line to sign it and once per candidate to compare it; all else is built-in functions. Lines are signed
where they are read, and only the texts of candidates are moved or stored.

Under a band that few lines share, all of them are compared. Where many do, each is first compared
with a few of the band's lines, which joins most families of similar lines in linear work. Then all
lines of such a band that are still in different components are compared, so none is left out.

Defined cases: blank lines are never removed; a NULL text has no lines; repeated rows repeat all their
lines; ties go to the smaller document id and line number, NULL ids last; an empty table gives an
empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from loomkit.llm.graph import connected_components
from loomkit.session import stage_bucketed_table, stage_table

SHINGLE = 5
# Similar lines have at least ALIKE of every OF shingles in common; whole numbers lose no pair to rounding.
ALIKE, OF = 4, 5
BANDS = 10
ROWS_PER_BAND = 4
# Bits of a key for each row; the highest stays free.
WIDTH = 15
FULL = (1 << WIDTH - 1) - 1
COMPARED_IN_FULL = 6
LINES_PER_PART = 1000
# Rows of the signature that candidates must agree on: similar lines agree on 32 of 40 on average.
LEAST_AGREED = 24
# Lines and characters that are read together; a longer line is read alone.
LINES_AT_ONCE, CHARACTERS_AT_ONCE = 512, 500_000
HASH_BITS = 64 - 9
# Of 64 bits each, to mark wanted keys.
MARKED_SLOTS = 1 << 19
# Odd, so that multiplying by them or by their powers only reorders the numbers of 64 and of 32 bits.
MIX, ORDER = np.uint64(0x9E3779B97F4A7C15), 0x85EBCA6B

def turned(value: Column, bits: int) -> Column:
    """A 64-bit value with its bits moved round, so that it sorts by bits that had no say before."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def blocks(*columns: pa.Array) -> Iterator[list[list[str]]]:
    """The texts of the columns, a bounded number of rows and characters at a time."""
    texts = [column.to_pylist() for column in columns]
    start = size = 0
    for n, row in enumerate(zip(*texts)):
        more = sum(map(len, row))
        if n > start and (n - start == LINES_AT_ONCE or size + more > CHARACTERS_AT_ONCE):
            yield [column[start:n] for column in texts]
            start, size = n, 0
        size += more
    if texts[0]:
        yield [column[start:] for column in texts]


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of the lines, one line after another, and how many each line has."""
    # With zeros after it, a line shorter than a shingle is its own.
    codes = np.frombuffer("".join(line + "\0" * SHINGLE for line in lines).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = np.maximum(lengths - (SHINGLE - 1), 1)
    hashes = np.zeros(len(codes) - (SHINGLE - 1), np.uint64)
    for at in range(SHINGLE):
        hashes ^= codes[at : at + len(hashes)]
        hashes *= MIX
        hashes ^= hashes >> np.uint64(32)
    within = np.repeat(np.tile([True, False], len(lines)), np.column_stack([counts, lengths + SHINGLE - counts]).ravel())
    return hashes[within[: len(hashes)]], counts


def signed(lines: list[str]) -> np.ndarray:
    """One row of keys per line, one key per band of its signature.

    The rows of the signature are the smallest and the largest shingle hash in several orders; a key
    holds some bits of each row of its band.
    """
    hashes, counts = shingles(lines)
    hashes, starts = hashes.astype(np.uint32), np.cumsum(counts) - counts
    keys = np.zeros((len(lines), BANDS), np.int64)
    for n in range(BANDS * ROWS_PER_BAND // 2):
        order = hashes * np.uint32(pow(ORDER, n + 1, 1 << 32))
        for row, end in ((2 * n, np.minimum), (2 * n + 1, np.maximum)):
            place, band = divmod(row, BANDS)
            keys[:, band] |= (end.reduceat(order, starts).astype(np.int64) & FULL) << WIDTH * place
    return keys


@F.arrow_udf(ArrayType(LongType()))
def band_keys(line: pa.Array) -> pa.Array:
    """The keys of each line, one per band of its signature."""
    keys = [np.zeros(0, np.int64), *(signed(lines).ravel() for (lines,) in blocks(line))]
    return pa.ListArray.from_arrays(np.arange(len(line) + 1, dtype=np.int32) * BANDS, np.concatenate(keys))


def may_be_similar(one: str, other: str) -> Column:
    """Whether two columns of ``keys`` agree on enough rows of the signature."""
    differing = [F.col(one)[band].bitwiseXOR(F.col(other)[band]) for band in range(BANDS)]
    # Where a row differs, the sum carries into the free bit above it.
    full, free = (sum(bits << WIDTH * place for place in range(ROWS_PER_BAND)) for bits in (FULL, FULL + 1))
    rows = [F.bit_count((each + F.lit(full)).bitwiseAND(F.lit(free))) for each in differing]
    return reduce(Column.__add__, rows) <= BANDS * ROWS_PER_BAND - LEAST_AGREED


def brief(keys: str) -> Column:
    """Two bits of every row of the signature, in two numbers, to leave out most pairs without their whole signatures."""
    lowest = F.lit(sum(3 << WIDTH * place for place in range(ROWS_PER_BAND)))
    halves = (range(BANDS // 2), range(BANDS // 2, BANDS))
    return F.array(*[reduce(Column.bitwiseOR, [F.shiftleft(F.col(keys)[band].bitwiseAND(lowest), 2 * n) for n, band in enumerate(half)]) for half in halves])


def may_agree(one: str, other: str) -> Column:
    """Whether two columns of ``brief`` signatures leave open that the whole ones agree on enough rows."""
    first_bits = F.lit(sum(1 << WIDTH * place + 2 * n for place in range(ROWS_PER_BAND) for n in range(BANDS // 2)))
    differing = [F.col(one)[half].bitwiseXOR(F.col(other)[half]) for half in range(2)]
    rows = [F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(first_bits)) for bits in differing]
    return reduce(Column.__add__, rows) <= BANDS * ROWS_PER_BAND - LEAST_AGREED


def shingle_sets(lines: list[str]) -> np.ndarray:
    """The sets of all shingles of the lines, in order, as hashes below the number of the line."""
    hashes, counts = shingles(lines)
    of_line = np.repeat(np.arange(len(lines), dtype=np.uint64), counts) << np.uint64(HASH_BITS)
    named = np.sort(of_line | hashes >> np.uint64(64 - HASH_BITS))
    return named[np.append(True, named[1:] != named[:-1])]


@F.arrow_udf(BooleanType())
def share_enough(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether two lines have enough shingles in common (exact Jaccard similarity)."""
    found = [np.zeros(0, bool)]
    for sides in blocks(one, other):
        both = np.sort(np.concatenate([shingle_sets(lines) for lines in sides]))
        twice = both[1:][both[1:] == both[:-1]]
        common, sizes = (np.bincount((each >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(sides[0])) for each in (twice, both))
        found.append(common * (ALIKE + OF) >= ALIKE * sizes)
    return pa.array(np.concatenate(found))


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without nearly all of those whose ``key`` none of ``wanted`` has; no row with such a key is lost.

    The keys wanted are marked in a field of bits whose size is fixed, so every task can hold it and the rows
    need not be moved to be asked. The more keys are wanted, the more others pass.
    """
    place = F.xxhash64(key)
    slot, bit = F.pmod(place, F.lit(MARKED_SLOTS)), F.shiftrightunsigned(place, 58).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marked = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(mark).alias("_marks"))
    return rows.withColumn("_slot", slot).join(F.broadcast(marked), "_slot").where(F.getbit("_marks", bit) == 1).drop("_slot", "_marks")


def band_members(lines: DataFrame) -> DataFrame:
    """The ``lines`` (``id``, ``keys``) under each ``band`` that several have, with their ``brief`` signature and how many have it (``n``)."""
    shared = lines.select(F.explode("keys").alias("band")).groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage_table(shared, "line-bands")
    bands = lines.select("id", brief("keys").alias("brief"), F.explode("keys").alias("band"))
    return likely_among(bands, shared, "band").join(shared, "band")


def agreeing(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``), once each, whose whole signatures in ``lines`` agree on enough rows."""
    left = pairs.distinct().join(lines.select(F.col("id").alias("a"), F.col("keys").alias("one")), "a")
    both = left.join(lines.select(F.col("id").alias("b"), F.col("keys").alias("other")), "b")
    return both.where(may_be_similar("one", "other")).select("a", "b")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that may be similar: all under a band of few lines, those with some leaders under one of many."""
    few = members.where(F.col("n") <= COMPARED_IN_FULL).groupBy("band").agg(F.collect_list(F.struct("id", "brief")).alias("ids"))
    among_few = few.select("ids", F.explode("ids").alias("one")).select("one", F.explode("ids").alias("other")).where("one.id < other.id")
    many = members.where(F.col("n") > COMPARED_IN_FULL)
    ends = []
    for bits in range(0, 64, 16):
        ends += [turned(end(turned(F.col("id"), bits)), 64 - bits if bits else 0) for end in (F.min, F.max)]
    leaders = many.groupBy("band").agg(F.array_distinct(F.array(*ends)).alias("leaders")).select("band", F.explode("leaders").alias("id"))
    leaders = leaders.join(many, ["band", "id"]).select("band", F.struct("id", "brief").alias("other"))
    led = many.select("band", F.struct("id", "brief").alias("one")).join(leaders, "band").where("one.id <> other.id").drop("band")
    pairs = among_few.union(led).where(may_agree("one.brief", "other.brief"))
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))


def texts_of(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``line`` of the lines in ``pairs``, once each; of ``places`` (``id``, ``line``), hardly any others move."""
    wanted = stage_table(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-lines")
    found = likely_among(places.select("id", "line"), wanted, "id").groupBy("id").agg(F.first("line").alias("line"))
    return stage_table(found.join(wanted, "id", "left_semi"), "compared-texts")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose lines in ``texts`` (``id``, ``line``) are similar."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("one")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("line").alias("other")), "b")
    return both.where(share_enough("one", "other")).select("a", "b")


def pairs_left_open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that may be similar, under crowded bands, and that ``groups`` (``node``, ``component``) leaves apart.

    The lines of a very crowded band are divided over several tasks. Only brief signatures are compared here.
    """
    crowded = members.where(F.col("n") > COMPARED_IN_FULL).withColumn("parts", F.floor(F.col("n") / LINES_PER_PART).cast("int"))
    named = crowded.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = stage_table(named, "crowded-lines")
    apart = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    still = named.join(apart.select("band"), "band")

    def side(part: Column, prefix: str) -> DataFrame:
        kept = [F.col(name).alias(prefix + name) for name in ("id", "component", "brief")]
        return still.select("band", part.alias("part"), *kept)

    one = side(F.pmod("id", F.col("parts") + 1).cast("int"), "a_")
    other = side(F.explode(F.sequence(F.lit(0), "parts")), "b_")
    pairs = one.join(other, ["band", "part"]).where((F.col("a_component") != F.col("b_component")) & (F.col("a_id") < F.col("b_id")))
    return pairs.where(may_agree("a_brief", "b_brief")).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def group_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all ``lines`` (``id``, ``keys``) that are similar to another; ``places`` have their texts."""
    members = stage_table(band_members(lines), "band-members")
    pairs = stage_table(agreeing(candidate_pairs(members), lines), "line-pairs")
    groups = stage_table(connected_components(similar_pairs(pairs, texts_of(pairs, places))), "line-components")
    still = stage_table(agreeing(pairs_left_open(members, groups), lines), "open-pairs")
    found = similar_pairs(still, texts_of(still, places))
    return stage_table(connected_components(groups.union(found)), "line-groups")


def similar_lines(docs: DataFrame) -> DataFrame:
    """Per line of ``docs`` that is not blank: ``doc_id``, ``line_no``, ``component`` and whether it is ``kept``."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(r"line RLIKE '[^\\x20\\x09-\\x0D]'")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no")
    places = split.select(F.xxhash64("line").alias("id"), place.alias("place"), "line")
    # Lines are signed where they are read, and then known by their signatures: texts move only to be compared.
    signed = places.select("id", "place", band_keys("line").alias("keys"))
    distinct = signed.groupBy("id").agg(F.first("keys").alias("keys"), F.min("place").alias("first"), F.count("*").alias("n"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored by id, so that looking up candidates moves the candidates and not the signatures.
    lines = stage_bucketed_table(distinct, "distinct-lines", buckets, "id")
    groups = group_lines(lines.select("id", "keys"), places).withColumnRenamed("node", "id")
    # Any other line stands in one place only and stays.
    known = lines.select("id", "n", "first").join(groups, "id", "left").where("n > 1 OR component IS NOT NULL")
    known = stage_table(known.select("id", F.coalesce("component", "id").alias("component"), "first"), "repeated-lines")
    first = known.groupBy("component").agg(F.min("first").alias("first"))
    owners = stage_table(known.drop("first").join(first, "component"), "first-lines")
    named = places.drop("line").join(owners, "id", "left")
    kept = F.coalesce("first", "place").eqNullSafe(F.col("place"))
    return named.select("place.doc_id", "place.line_no", F.coalesce("component", "id").alias("component"), kept.alias("kept"))
