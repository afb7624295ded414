"""The corpus operators applied to the tables of a folder, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import captures, curriculum, exact, languages, lines, phrases, quality, secret_scan, simhash, suffixes, templates
from loomkit.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    prints = exact.text_prints(read_table(spark, folder, "documents"))
    return exact.find_copies(prints, exact.build_index(prints)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of 1.5 times the corpus takes from it, in the order of first reading.

    Documents that the mix leaves out come last.
    """
    placed = curriculum.place_documents(read_table(spark, folder, "documents"))
    return placed.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "row").drop("row")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how much was found."""
    found = templates.find_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_score(F.col("text"), field).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and return their captures in index order."""
    pages = read_table(spark, folder, "pages")
    name = F.concat(F.lit("urn:page:"), F.col("page_id"))
    runs = captures.capture_runs(spark, captures.write_archives(spark, pages, name, F.col("url"), F.col("html")))
    page_id = F.substring_index("record_id", ":", -1).cast("long")
    index = captures.merge_runs(captures.mark_revisits(runs, page_id))
    return index.select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    found = secret_scan.scan(read_table(spark, folder, "documents"), F.col("doc_id"), F.col("text"))
    counts = [secret_scan.span_count(F.col("found"), rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.RULES]
    spans = secret_scan.written_spans(F.col("found"))
    return found.select(F.col("path").alias("doc_id"), *counts, spans.alias("spans")).withColumn("base_sha256", F.sha2("spans", 256))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with another one."""
    return suffixes.shared_passages(read_table(spark, folder, "documents"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, with its group of similar lines and whether it stays."""
    return lines.similar_lines(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name one."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    tree = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.predicted_language(F.col("text"), tree).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words most belong together."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
