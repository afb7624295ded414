"""A positional index of the words of all works, and the places where phrases stand in them.

The words of a work form one sequence, over line ends and blank lines. The index has one row per word and
place, sorted by word, so that a search reads the files and row groups of its own words only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions.arrays import explode_present
from loomkit.functions.text import line_tokens
from loomkit.operators.slots import slots_before, with_neighbours

INDEX_SCHEMA = "word string, work string, place long, line_no int, line_id long, position int"
LINES_PER_SLOT = 4096


def index_words(lines: DataFrame) -> DataFrame:
    """Rows of ``INDEX_SCHEMA`` from ``lines`` (``work``, ``line_no``, ``line_id``, ``line``).

    ``place`` counts the words of the work, ``position`` those of the line.
    """
    sized = lines.select("work", "line_no", "line_id", "line", F.size(line_tokens(F.col("line"))).alias("n"), F.floor(F.col("line_no") / LINES_PER_SLOT).alias("slot"))
    sized = with_neighbours(sized, ["work"], {"words": F.sum("n")}, {"words_before": F.sum("words").over(slots_before("work"))})
    earlier = Window.partitionBy("work", "slot").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("words_before", F.lit(0)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    placed = sized.select("work", "line_no", "line_id", "line", start.alias("start"))
    words = explode_present(placed, line_tokens(F.col("line")), "word", keep=("work", "line_no", "line_id", "start"), pos="at")
    return words.select("word", "work", (F.col("start") + F.col("at")).alias("place"), "line_no", "line_id", (F.col("at") + 1).alias("position"))


def write_index(lines: DataFrame, path: str) -> None:
    """Build the index of ``lines`` at ``path``, replacing an earlier one."""
    # A common word spreads over several files, cut by work and place.
    in_order = index_words(lines).repartitionByRange("word", "work", "place").sortWithinPartitions("word", "work", "place")
    in_order.write.mode("overwrite").parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """Every place where one of ``phrases`` stands, by the line and position of its first word.

    Phrases are split into words as lines are; one without words is nowhere.
    """
    given = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    tokens = given.select("phrase", line_tokens(F.col("phrase")).alias("words"))
    asked = tokens.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
    # As many rows as the phrases have words.
    words = sorted({r["word"] for r in asked.select("word").collect()})
    index = spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word").isin(words))
    met = index.join(F.broadcast(asked), "word").withColumn("start", F.col("place") - F.col("offset"))
    # Words of one place seldom lie in the same file, so they are shuffled before they are combined:
    # combining them where they are read would hold all places of a common word in memory.
    met = met.repartition("phrase", "work", "start").groupBy("phrase", "size", "work", "start")
    first = F.max(F.when(F.col("offset") == 0, F.struct("line_no", "line_id", "position"))).alias("first")
    return met.agg(F.count("*").alias("n"), first).where("n = size").select("phrase", "work", "first.*")
