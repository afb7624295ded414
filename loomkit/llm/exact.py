"""Exact copies of texts, found through an extendible-hash index kept in shared files.

Texts count as equal when they are identical without their white space. One pass over the texts
gives a small row per document (hash, SHA-256 digest, length). Equal digests are combined in each
task before anything is shuffled, so a text with any number of copies is one index entry.

The index is a folder of bucket files. Its directory starts as one bucket and doubles where a
bucket holds more entries than its capacity, splitting that key range in two; each bucket is then
owned by one task, which chains the digests that share a key. A look-up finds the chain by key and
walks it comparing digest bytes, so texts whose keys collide stay apart.

Defined cases: a NULL text counts as empty; empty texts are copies of each other; NULL ids come
last among equals; rows that repeat both id and text are copies, of which one stays; an empty table gives
an empty result; other columns are never read.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.session import scratch_path, stage_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text without its white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def text_prints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """One small stored row per document: ``row``, ``doc_id``, ``digest``, ``hash`` and length."""
    prints = docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"),
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("length"),
    )
    return stage_table(prints.withColumn("hash", F.xxhash64("digest")), "text-prints")


def split_directory(sizes: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """``(slot, bucket)`` for all ``2**depth`` slots, given the entries per slot.

    A bucket is a run of slots named by its first one. Buckets over ``capacity`` split in half
    until they fit or hold a single slot.
    """
    before = [0, *accumulate(sizes.get(slot, 0) for slot in range(1 << depth))]
    directory, pending = [], [(0, 1 << depth)]
    while pending:
        first, width = pending.pop()
        if width > 1 and before[first + width] - before[first] > capacity:
            pending += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            directory += [(slot, first) for slot in range(first, first + width)]
    return directory


def build_index(prints: DataFrame, capacity: int = 10_000, depth: int = 14, key_bits: int = 64) -> DataFrame:
    """Write the index of ``prints`` to shared files and read it: ``bucket``, ``key``, ``chain``.

    ``depth`` bounds the directory at ``2**depth`` slots; ``capacity`` is the number of entries
    above which a bucket splits. ``key_bits`` (at least ``depth``) is the length of the hash key.
    """
    spark = prints.sparkSession
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    entries = stage_table(
        prints.groupBy("hash", "digest").agg(F.count("*").alias("group_size"), best.alias("best")), "index-entries"
    )
    slot = F.shiftrightunsigned("hash", 64 - depth)
    sizes = {r["slot"]: r["n"] for r in entries.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect()}
    directory = spark.createDataFrame(split_directory(sizes, depth, capacity), "slot long, bucket long")
    # The directory has 2**depth rows whatever the size of the corpus.
    placed = entries.withColumn("slot", slot).join(F.broadcast(directory), "slot")
    link = F.struct("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    chains = placed.groupBy("bucket", F.shiftrightunsigned("hash", 64 - key_bits).alias("key")).agg(
        F.sort_array(F.collect_list(link)).alias("chain")
    )
    path = scratch_path(spark, "text-index")
    chains.repartition("bucket").write.partitionBy("bucket").parquet(path)
    return spark.read.schema(chains.schema).parquet(path)


def find_copies(prints: DataFrame, index: DataFrame, key_bits: int = 64) -> DataFrame:
    """Per row of ``prints``: its digest, the row that stays for it, and the size of its group."""
    keyed = prints.withColumn("key", F.shiftrightunsigned("hash", 64 - key_bits))
    found = keyed.join(index.select("key", "chain"), "key", "left")
    own = F.get(F.filter("chain", lambda link: link["digest"] == F.col("digest")), F.lit(0))
    return found.select("row", "doc_id", "digest", own.alias("entry")).select(
        "row", "doc_id", "entry.keep_id", "entry.group_size", (F.col("row") == F.col("entry.keep_row")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept as they are."""
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-docs")
    prints = text_prints(rows.select("row", f"doc.`{id_col}`", f"doc.`{text_col}`"), id_col, text_col, F.col("row"))
    gone = find_copies(prints, build_index(prints)).where(~F.col("kept")).select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
