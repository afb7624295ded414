"""Text corpus queries over the ``corpus_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import phrase_index
from loomkit.operators import text as ops
from loomkit.plans.jobs import read_key_counts, write_char_count, write_term_counts
from loomkit.session import scratch_path
from loomkit.sources.tables import read_table

CORPUS = "corpus_lines"
DEFAULT_TERMS = ("The", "Thou", "Zephyr")
DEFAULT_PATTERN = "th[a-z]+"


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line."""
    return ops.with_tokens(corpus(spark, data_dir).select("line_id", "line"))


# A line has some 50 pairs, so the pairs of so many lines fit into the memory of a task.
LINES_PER_TASK = 50_000


def dealt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as it is read, or dealt out anew where its files give too few tasks.

    Word pairs take far more time and memory than their lines. A corpus in one small file would keep one core
    busy, and a large split has more pairs than its task can count in memory, so that most would be spilled
    before they are shuffled. A corpus in enough splits is never shuffled.
    """
    lines = corpus(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    return lines if lines.rdd.getNumPartitions() >= tasks else lines.repartition(tasks)


def dealt_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_tokens(dealt_lines(spark, data_dir).select("line_id", "line"))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_count(corpus(spark, data_dir).select("line_id"))


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.char_count(corpus(spark, data_dir).select("line"))


def term_count(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    return ops.term_counts(corpus(spark, data_dir).select("line"), terms)


def grep_count(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return ops.regex_match_counts(corpus(spark, data_dir).select("line"), pattern)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenized(spark, data_dir).select("line_id", "tokens")


def line_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_word_pairs(dealt_tokens(spark, data_dir), keep=("line_id",))


def cooccurrence_counts(spark: SparkSession, data_dir: str, min_n: int = 1) -> DataFrame:
    return ops.cooccurrence_counts(dealt_tokens(spark, data_dir), min_n=min_n)


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pair_stats(dealt_tokens(spark, data_dir))


def approx_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_pair_stats(dealt_tokens(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return ops.top_pairs(dealt_tokens(spark, data_dir), k=k)


def top_pairs_for_word(spark: SparkSession, data_dir: str, word: str = "thou", k: int = 10) -> DataFrame:
    return ops.top_pairs_for_word(tokenized(spark, data_dir), word=word, k=k)


def word_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_line_counts(tokenized(spark, data_dir))


def sentence_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = dealt_lines(spark, data_dir).select("work", "line_no", "line")
    return ops.sentence_cooccurrence_counts(lines)


def approx_top_pairs(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return ops.approx_top_pairs(dealt_tokens(spark, data_dir), k=k)


def word_associates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.word_associates(dealt_tokens(spark, data_dir), k=k)


def work_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.work_term_weights(ops.with_tokens(corpus(spark, data_dir).select("work", "line")))


def frequent_word_sets(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    return ops.frequent_word_sets(tokenized(spark, data_dir), percent)


def speaker_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.speaker_shares(corpus(spark, data_dir))


DEFAULT_PHRASES = ("of the", "To be", "and in the", "the the")


def phrase_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Index the corpus, then answer the phrases from the index alone."""
    index = scratch_path(spark, "phrase-index")
    phrase_index.write_index(corpus(spark, data_dir), index)
    return phrase_index.find_phrases(spark, index, phrases)


COUNTED_TERMS = ("thou", "And", "my", "The")


def counts_text_write(spark: SparkSession, data_dir: str, terms: Sequence[str] = COUNTED_TERMS) -> DataFrame:
    """The files that the character and term count jobs write, as one text per job."""
    lines = corpus(spark, data_dir).select("line")
    written = {name: scratch_path(spark, name) for name in ("char_count_job", "term_count_job")}
    write_char_count(lines, written["char_count_job"])
    write_term_counts(lines, written["term_count_job"], terms)
    contents = [read_key_counts(spark, path).select(F.lit(name).alias("job"), "content") for name, path in written.items()]
    return contents[0].union(contents[1])
