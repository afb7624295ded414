"""Text corpus operators: character and term counts, regex matches, tokens and word pairs.

A corpus is a DataFrame with one row per line. Word pairs follow the per-line rule: with ``d`` the
distinct tokens of a line in order of first appearance, a line emits ``(d[i], d[j])`` for every
``i < j`` and ``(d[i], d[i])`` when ``d[i]`` occurs at least twice. Pairs of common words are counted
where their lines are read; a rarer word moves once per line, together with its partners.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loomkit.functions.arrays import explode_present
from loomkit.functions.text import (
    clean_piece,
    line_tokens,
    repeated_tokens,
    strip_line_end,
    utf16_length,
    whitespace_pieces,
)
from loomkit.operators.slots import slots_before, with_neighbours
from loomkit.operators.topk import ranked_top_k
from loomkit.session import stage_table

PAIR_KEY = ["w1", "w2"]


# ---------------------------------------------------------------- counts over raw lines


def char_count(lines: DataFrame, line_col: str = "line", key: str = "Characters") -> DataFrame:
    """One row ``(key, n)`` with the total UTF-16 length of all lines; no row for no input.

    One trailing carriage return per line is a line end and is not counted.
    """
    length = utf16_length(strip_line_end(F.col(line_col)))
    return lines.groupBy(F.lit(key).alias("key")).agg(F.sum(length).cast("long").alias("n"))


def line_count(lines: DataFrame) -> DataFrame:
    """One row with the number of lines, blank and repeated lines included (0 for no input)."""
    return lines.agg(F.count(F.lit(1)).alias("n"))


def term_counts(lines: DataFrame, terms: Sequence[str], line_col: str = "line") -> DataFrame:
    """Whole-word occurrences of each term, ignoring ASCII case, counted in one pass.

    Lines split at space, tab, LF, CR and FF; each piece loses its non-word characters and matches
    a term when equal to it ignoring case. Rows carry the term as given; unmatched terms give no row.
    """
    lowered = sorted({t.lower() for t in terms})
    pieces = explode_present(lines, whitespace_pieces(F.col(line_col)), "piece")
    words = pieces.select(F.lower(clean_piece(F.col("piece"))).alias("low"))
    counts = words.where(F.col("low").isin(lowered)).groupBy("low").agg(F.count(F.lit(1)).alias("n"))
    spellings = F.array(*[F.struct(F.lit(t).alias("key"), F.lit(t.lower()).alias("low")) for t in terms])
    term_rows = lines.sparkSession.range(1).select(F.inline(spellings))
    return counts.join(F.broadcast(term_rows), "low").select("key", "n")


def regex_match_counts(lines: DataFrame, pattern: str, line_col: str = "line") -> DataFrame:
    """Count each distinct match of a Java regular expression over all lines, largest first.

    Matches are found left to right without overlap, as ``Matcher.find`` does.
    """
    matches = explode_present(lines, F.regexp_extract_all(F.col(line_col), F.lit(pattern), 0), "matched")
    counts = matches.groupBy("matched").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("matched"))


# ---------------------------------------------------------------- tokens and pairs


def with_tokens(lines: DataFrame, line_col: str = "line", out: str = "tokens") -> DataFrame:
    """Add the lower-case word tokens of each line (see ``functions.text.line_tokens``)."""
    return lines.withColumn(out, line_tokens(F.col(line_col)))


def _pair_rows(df: DataFrame, distinct: Column, repeats: Column, keep: Sequence[str]) -> DataFrame:
    """One row per emitted pair, from each row's distinct tokens and its repeated tokens.

    Each word, exploded with its position, is paired with the slice of the distinct tokens after
    it, starting at the word itself when it repeats. Only generators, ``slice`` and
    ``array_contains`` run per word, so the whole step stays in generated code.
    """
    staged = df.select(*keep, distinct.alias("_d"), repeats.alias("_r"))
    per_word = explode_present(staged, F.col("_d"), "w1", keep=(*keep, "_d", "_r"), pos="_i")
    start = F.when(F.array_contains("_r", F.col("w1")), F.col("_i") + 1).otherwise(F.col("_i") + 2)
    partners = F.slice("_d", start, F.size("_d") - start + 1)
    return per_word.select(*keep, "w1", F.explode(partners).alias("w2"))


def line_word_pairs(tokenized: DataFrame, keep: Sequence[str] = ("line_id",), tokens_col: str = "tokens") -> DataFrame:
    """Per line, each ordered pair of distinct tokens once, plus a self-pair per repeated token."""
    tokens = F.col(tokens_col)
    return _pair_rows(tokenized, F.array_distinct(tokens), repeated_tokens(tokens), list(keep))


def count_pairs(pairs: DataFrame, min_n: int = 1) -> DataFrame:
    """Number of rows per ``(w1, w2)``, keeping counts of at least ``min_n``.

    Tokens never contain a space, so a space joins a pair into one key, which takes less room than two
    columns where pairs are gathered, spilled and shuffled.
    """
    counts = pairs.groupBy(F.concat_ws(" ", *PAIR_KEY).alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    words = [F.substring_index("pair", " ", side).alias(word) for word, side in zip(PAIR_KEY, (1, -1))]
    counts = counts.select(*words, "n")
    return counts.where(F.col("n") >= min_n) if min_n > 1 else counts


# A word is common if more than one row in so many has it. Rows have few words, so few words are common.
COMMON_ONE_IN = 300
# A line has some 50 pairs, so a task can count the different pairs of so many lines in memory.
ROWS_PER_TASK = 50_000


def rows_per_word(rows: DataFrame, distinct: Column) -> DataFrame:
    """For every ``word`` the number ``n`` of rows that have it, and under the empty word that of all rows."""
    words = explode_present(rows, F.array_append(distinct, F.lit("")), "word")
    return stage_table(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-rows")


def rows_counted(held: DataFrame) -> int:
    """The number of rows that ``rows_per_word`` went through."""
    return sum(r["n"] for r in held.where("word = ''").collect())


def words_held(held: DataFrame, least: int) -> list[str]:
    """The words that at least so many rows have."""
    return [r["word"] for r in held.where((F.col("n") >= least) & (F.col("word") != "")).collect()]


def count_row_pairs(rows: DataFrame, distinct: Column, repeats: Column, held: DataFrame | None = None) -> DataFrame:
    """For every pair that ``rows`` emit (see ``_pair_rows``), the number of rows that emit it.

    There are few different pairs of common words, so they are combined before they are shuffled. Most other
    pairs are rare, and combining them hardly helps: there, each rarer word of a row moves once, with all its
    partners in one text, and its pairs are counted where it arrives. No such word has a large share of the rows.
    ``held`` is the result of ``rows_per_word``, where it is known.
    """
    staged = rows.select(distinct.alias("_d"), repeats.alias("_r"))
    held = rows_per_word(rows, distinct) if held is None else held
    total = rows_counted(held)
    often = words_held(held, total // COMMON_ONE_IN + 1)
    staged = staged.withColumn("_c", F.filter("_d", lambda word: word.isin(often)))
    common = stage_table(count_pairs(_pair_rows(staged, F.col("_c"), F.array_intersect("_r", "_c"), [])), "common-pairs")

    per_word = explode_present(staged, F.col("_d"), "word", keep=("_d", "_r", "_c"), pos="_i").where(~F.array_contains("_c", F.col("word")))
    start = F.when(F.array_contains("_r", F.col("word")), F.col("_i") + 1).otherwise(F.col("_i") + 2)
    after = F.slice("_d", start, F.size("_d") - start + 1)
    # A rarer word before this one has their pair among its own partners.
    before = F.array_intersect(F.slice("_d", 1, F.col("_i")), F.col("_c"))
    partners = per_word.select("word", F.array_join(after, " ").alias("after"), F.array_join(before, " ").alias("before"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))
    sides = F.array(*[F.struct(F.lit(side == "after").alias("leads"), F.col(side).alias("others")) for side in ("after", "before")])
    met = partners.repartition(tasks, "word").select("word", F.inline(sides)).where("others <> ''")
    met = met.select("word", "leads", F.explode(F.split("others", " ")).alias("other"))
    counts = met.groupBy("word", "leads", "other").agg(F.count(F.lit(1)).alias("n"))
    pair = [F.when(F.col("leads") == first, F.col("word")).otherwise(F.col("other")).alias(w) for w, first in zip(PAIR_KEY, (True, False))]
    return common.union(counts.select(*pair, "n"))


def cooccurrence_counts(tokenized: DataFrame, min_n: int = 1, tokens_col: str = "tokens") -> DataFrame:
    """For every ordered word pair, the number of lines that emit it."""
    tokens = F.col(tokens_col)
    counts = count_row_pairs(tokenized, F.array_distinct(tokens), repeated_tokens(tokens))
    return counts.where(F.col("n") >= min_n) if min_n > 1 else counts


def pair_stats(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Total pair occurrences, distinct pairs and the distinct share in percent (one row).

    The total is the sum of the per-pair counts, so one grouped count feeds both figures.
    """
    counts = cooccurrence_counts(tokenized, tokens_col=tokens_col)
    stats = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("n_unique"),
    )
    return stats.withColumn("pct_unique", F.try_divide(F.col("n_unique") * 100.0, F.col("total")))


def pairs_per_line(tokens: Column) -> Column:
    """Number of pairs a line emits, without emitting them: C(m, 2) plus one per repeated token."""
    m = F.size(F.array_distinct(tokens)).cast("long")
    return (m * (m - 1) / 2).cast("long") + F.size(repeated_tokens(tokens)).cast("long")


SKETCH_PARTS = 256


def _in_parts(rows: DataFrame) -> GroupedData:
    """``rows`` grouped by where they lie, so that many tasks merge sketches before the last one does."""
    return rows.withColumn("_part", F.spark_partition_id() % SKETCH_PARTS).groupBy("_part")


def approx_pair_stats(tokenized: DataFrame, lg_k: int = 18, tokens_col: str = "tokens") -> DataFrame:
    """Exact pair total and a HyperLogLog estimate of the distinct pairs, with no pair shuffle.

    Every pair is hashed to 64 bits where it is emitted; each task folds its hashes into one
    HLL sketch with 2^lg_k buckets (relative standard error about 1.04 / 2^(lg_k/2), 0.2% at 18)
    and only the sketches are merged, so no pair crosses the network.
    """
    pairs = line_word_pairs(tokenized.select(tokens_col), keep=(), tokens_col=tokens_col)
    parts = _in_parts(pairs).agg(F.count(F.lit(1)).alias("total"), F.hll_sketch_agg(F.xxhash64("w1", "w2"), lg_k).alias("sketch"))
    distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    stats = parts.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(distinct, F.lit(0.0)).alias("n_unique_est"))
    return stats.withColumn("pct_unique_est", F.try_divide(F.col("n_unique_est") * 100.0, F.col("total")))


def word_line_counts(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """For every token, the number of lines containing it at least once."""
    words = explode_present(tokenized, F.array_distinct(F.col(tokens_col)), "word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _pair_order() -> list[Column]:
    return [F.desc("n"), F.asc("w1"), F.asc("w2")]


def top_pairs(tokenized: DataFrame, k: int = 25, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` pairs that share the most lines, ranked, ties by ``w1`` then ``w2``."""
    return ranked_top_k(cooccurrence_counts(tokenized, tokens_col=tokens_col), k, _pair_order())


def top_pairs_for_word(tokenized: DataFrame, word: str, k: int = 10, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` most frequent pairs with ``word`` on either side, ranked; ``word`` is used as given.

    Only lines containing the word are read further, and each emits only the word's own pairs,
    which is linear in the line length.
    """
    tokens = F.col(tokens_col)
    w = F.lit(word)
    lines = tokenized.select(tokens_col).where(F.array_contains(tokens, word))
    d = F.array_distinct(tokens)
    pos = F.array_position(d, w).cast("int")
    before = F.slice(d, 1, pos - 1)
    after = F.slice(d, pos + 1, F.size(d) - pos)
    self_pair = F.when(
        F.array_contains(repeated_tokens(tokens), w), F.array(F.struct(w.alias("w1"), w.alias("w2")))
    ).otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))
    pairs_of_line = F.concat(
        F.transform(before, lambda x: F.struct(x.alias("w1"), w.alias("w2"))),
        F.transform(after, lambda x: F.struct(w.alias("w1"), x.alias("w2"))),
        self_pair,
    )
    pairs = lines.select(F.inline(pairs_of_line))
    return ranked_top_k(count_pairs(pairs), k, _pair_order())


def fraction_to_order(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` as a whole number of 60 binary places, for counts of up to 18 digits.

    Only equal fractions tie, however close others are. Decimals, because the product passes 64 bits.
    """
    scaled = part.cast("decimal(18,0)") * F.lit(1 << 60).cast("decimal(19,0)")
    return F.call_function("div", scaled, whole.cast("decimal(18,0)"))


def word_associates(tokenized: DataFrame, k: int = 10, tokens_col: str = "tokens") -> DataFrame:
    """Per word, the ``k`` words most strongly tied to it, ranked from 1.

    The strength of two words is ``2 n / (a + b)``: ``n`` lines hold both, ``a`` and ``b`` lines hold
    the one and the other. Ties go to the larger ``n``, then to the first associate by code point.
    Ranks are cut to ``k`` in every task before the shuffle, so a word that meets the whole
    vocabulary sends few rows.
    """
    tokens = F.col(tokens_col)
    in_order = F.array_sort(F.array_distinct(tokens))
    none = F.array().cast("array<string>")
    lines = rows_per_word(tokenized, F.array_distinct(tokens))
    # Not stored in between: the tasks that count pairs hold few enough to rank them in memory.
    together = count_row_pairs(tokenized, in_order, none, lines)
    first, second = (lines.select(F.col("word").alias(w), F.col("n").alias(n)) for w, n in (("w1", "a"), ("w2", "b")))
    tied = together.join(first, "w1").join(second, "w2").withColumn("total", F.col("a") + F.col("b"))
    tied = tied.withColumn("strength", fraction_to_order(2 * F.col("n"), F.col("total")))
    ways = F.array(*[F.struct(F.col(w).alias("word"), F.col(o).alias("associate")) for w, o in (("w1", "w2"), ("w2", "w1"))])
    both = tied.select("n", "total", "strength", F.inline(ways))
    strongest = Window.partitionBy("word").orderBy(F.desc("strength"), F.desc("n"), F.asc("associate"))
    ranked = both.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= k)
    return ranked.select("word", "rank", "associate", "n", (2 * F.col("n") / F.col("total")).alias("strength"))


def work_term_weights(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per work and word: its count ``n``, the ``n_works`` that hold it, and ``n * ln(works / n_works)``.

    Works without a word give no row but count among all works.
    """
    words = explode_present(tokenized, F.col(tokens_col), "word", keep=("work",))
    counts = stage_table(words.groupBy("work", "word").agg(F.count(F.lit(1)).alias("n")), "work-words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_works"))
    works = tokenized.select("work").distinct().count()
    weight = F.col("n") * F.ln(F.lit(works) / F.col("n_works"))
    return counts.join(spread, "word").select("work", "word", "n", "n_works", weight.alias("weight"))


def words_with_partners(lines: DataFrame, needed: int) -> DataFrame:
    """``lines`` (``words``, each once) without the words that no frequent set of three or more has in that line.

    Every word of such a set forms a pair with two or more others of it, and ``needed`` lines contain each pair.
    Few pairs are that frequent: on average no more per line than a line has, times the lines over ``needed``.
    """
    pairs = lines.select("words", F.explode("words").alias("word")).select("word", F.explode("words").alias("other"))
    partners = defaultdict(list)
    for word, other, _ in pairs.where("word < other").groupBy("word", "other").count().where(F.col("count") >= needed).collect():
        partners[word].append(other)
        partners[other].append(word)
    known = F.map_from_arrays(
        F.array(*map(F.lit, partners)).cast("array<string>"),
        F.array(*[F.array(*map(F.lit, others)) for others in partners.values()]).cast("array<array<string>>"),
    )
    kept = F.filter("words", lambda word: F.size(F.array_intersect(known[word], "words")) > 1)
    return lines.select(kept.alias("words")).where(F.size("words") > 2)


def frequent_word_sets(tokenized: DataFrame, percent: float = 1, least: int = 10, tokens_col: str = "tokens") -> DataFrame:
    """Sets of three or more words that at least ``percent`` of all lines, and ``least`` lines, contain.

    A word of such a set is as frequent itself, and a line has few words, so few words are left to combine:
    on average no more per line than a line has, times ``100 / percent``. Counting their pairs first leaves fewer
    still, which matters as the frequent-pattern trees that count the sets take far more time than the pairs.
    Equal lines share a path of the trees.
    """
    needed = max(least, math.ceil(tokenized.count() * Fraction(str(percent)) / 100))
    frequent = [r["word"] for r in word_line_counts(tokenized, tokens_col).where(F.col("n") >= needed).collect()]
    words = F.array_intersect(tokens_col, F.array(*map(F.lit, frequent)).cast("array<string>"))
    # The outer form, as a plain explode has its input filtered first and so finds the words of every line twice.
    lines = tokenized.select(F.explode_outer(F.array(words)).alias("words")).where(F.size("words") > 2)
    lines = stage_table(words_with_partners(stage_table(lines, "frequent-words"), needed), "partnered-words")
    # A little less than the count asks for, so that rounding loses no set.
    found = FPGrowth(itemsCol="words", minSupport=min(1.0, (needed - 0.5) / max(lines.count(), 1))).fit(lines).freqItemsets
    sets = found.where((F.size("items") > 2) & (F.col("freq") >= needed))
    return sets.select(F.array_join(F.array_sort("items"), " ").alias("words"), F.size("items").alias("size"), F.col("freq").alias("n"))


HEADING = r"^[ \t\r]*([A-Z]+)\.[ \t\r]*\z"


def speaker_shares(lines: DataFrame, lines_per_slot: int = 4096) -> DataFrame:
    """Per ``work`` and speaker: speeches, lines with words, and words, from ``work``, ``line_no``, ``line_id``, ``line``.

    A speaker's heading is one word in capitals with a period, alone on its line. What follows is the
    speaker's until the next heading; text before the first one is nobody's.
    """
    name = F.regexp_extract("line", HEADING, 1)
    rows = lines.select(
        "work", "line_no", "line_id", F.when(name != "", name).alias("heading"),
        F.size(line_tokens(F.col("line"))).cast("long").alias("words"), F.floor(F.col("line_no") / lines_per_slot).alias("slot"),
    )
    last = F.max(F.when(F.col("heading").isNotNull(), F.struct("line_no", "line_id", "heading")))["heading"]
    rows = with_neighbours(rows, ["work"], {"last": last}, {"earlier": F.last("last", ignorenulls=True).over(slots_before("work"))})
    so_far = Window.partitionBy("work", "slot").orderBy("line_no", "line_id")
    spoken = rows.withColumn("speaker", F.coalesce(F.last("heading", ignorenulls=True).over(so_far), "earlier")).where("speaker IS NOT NULL")
    text = F.when(F.col("heading").isNull(), F.col("words")).otherwise(0)
    return spoken.groupBy("work", "speaker").agg(F.count("heading").alias("n_speeches"), F.count_if(text > 0).alias("n_lines"), F.sum(text).alias("n_words"))


def approx_top_pairs(
    tokenized: DataFrame, k: int = 25, max_items: int = 100_000, tokens_col: str = "tokens"
) -> DataFrame:
    """The most frequent word pairs with estimated counts, without a grouped count of all pairs.

    Pairs are folded, per task, into a frequent-items sketch (``approx_top_k``) that tracks at
    most ``max_items`` items; only sketches are merged. Each estimate is within about
    ``3.5 * total / max_items`` of the true count. Tokens never contain a space, so a space joins
    the two words of a pair into one item.
    """
    pairs = line_word_pairs(tokenized.select(tokens_col), keep=(), tokens_col=tokens_col)
    item = F.concat_ws(" ", "w1", "w2")
    top = pairs.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(k)}, {int(max_items)})").alias("top")
    )
    rows = top.select(F.inline("top"))
    parts = F.split("item", " ")
    return rows.select(
        F.get(parts, 0).alias("w1"), F.get(parts, 1).alias("w2"), F.col("count").cast("long").alias("n_est")
    )


# ---------------------------------------------------------------- sentences

SENTENCE_END = r"(?<=[.!?])"


def sentence_cooccurrence_counts(lines: DataFrame, chunk_lines: int = 4096) -> DataFrame:
    """Word pairs counted per sentence instead of per line.

    The lines of a work, in ``line_no`` order and joined by spaces, form one text; a sentence ends
    just after '.', '!' or '?', or at the end of the work. Each chunk of ``chunk_lines`` lines goes to
    one task, which puts its sentences together, so no task ever holds a whole work. Only the first and
    the last sentence of a chunk can go on in another one. Their words alone move again, and a
    sentence over many chunks gathers its distinct words only.
    """
    chunk = F.floor(F.col("line_no") / chunk_lines)
    # Lines without a work or a number belong to no text. Dealt by an expression, so that lines
    # which were just dealt out evenly move once and not twice.
    placed = lines.where(F.col("work").isNotNull() & F.col("line_no").isNotNull()).repartition("work", chunk)
    pieces = placed.select("work", "line_no", chunk.alias("chunk"), F.split("line", SENTENCE_END).alias("pieces")).withColumn("n_end", F.size("pieces") - 1)
    in_chunk = Window.partitionBy("work", "chunk")
    before_line = in_chunk.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumns({"earlier": F.coalesce(F.sum("n_end").over(before_line), F.lit(0)), "last": F.sum("n_end").over(in_chunk)})
    per_piece = explode_present(numbered, F.col("pieces"), "piece", keep=("work", "chunk", "line_no", "earlier", "last"), pos="j")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "j", "piece")))
    parts = per_piece.groupBy("work", "chunk", "last", (F.col("earlier") + F.col("j")).alias("place")).agg(in_order.alias("pieces"))
    parts = with_tokens(parts.withColumn("text", F.array_join("pieces.piece", " ")), "text")
    parts = parts.select("work", "chunk", "last", "place", F.array_distinct("tokens").alias("distinct"), repeated_tokens(F.col("tokens")).alias("repeats"))
    parts = stage_table(parts, "sentence-parts")

    whole = (F.col("place") > 0) & (F.col("place") < F.col("last"))
    # Every chunk has a first sentence, if only an empty one.
    before_chunk = Window.partitionBy("work").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.where("place = 0").select("work", "chunk", F.coalesce(F.sum("last").over(before_chunk), F.lit(0)).alias("offset"))
    cut = parts.where(~whole).join(offsets, ["work", "chunk"]).withColumn("sentence", F.col("offset") + F.col("place"))
    # Repeats of a word are combined in each task, and a long sentence is spread by word.
    words = explode_present(cut, F.col("distinct"), "word", keep=("work", "sentence", "chunk", "repeats"), pos="at")
    words = words.select("work", "sentence", "word", F.struct("chunk", "at").alias("first"), F.array_contains("repeats", F.col("word")).alias("again"))
    words = words.groupBy("work", "sentence", "word").agg(F.min("first").alias("first"), ((F.count(F.lit(1)) > 1) | F.bool_or("again")).alias("again"))
    joined = words.groupBy("work", "sentence").agg(F.array_sort(F.collect_list(F.struct("first", "word", "again"))).alias("ws"))
    joined = joined.select(F.col("ws.word").alias("distinct"), F.filter("ws", lambda e: e["again"])["word"].alias("repeats"))
    sentences = parts.where(whole).select("distinct", "repeats").union(stage_table(joined, "joined-sentences"))
    sentences = sentences.where((F.size("distinct") > 1) | (F.size("repeats") > 0))
    return count_row_pairs(sentences, F.col("distinct"), F.col("repeats"))
