"""Secrets in every version of every file, scanning no content twice.

The ledger is a folder of Parquet files with one row per text (addressed by its SHA-256) and
version of a rule that has been run on it. A scan asks it by address which texts lack a current rule,
reads these texts once, runs only those rules, and appends what it finds. Findings are then joined back to all paths
that hold the text. Everything is built-in functions: a text is split at its matches, and the lengths
of the pieces give their positions.

Defined cases: a NULL text is empty; a NULL path is kept; repeated rows and texts share one scan and
are reported each; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import scratch_path, stage_table


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is under ``least`` characters do not count."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
# So many addresses, of 64 characters each, are sent to all tasks.
FEW_BLOBS = 100_000
SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of all leftmost matches that count."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    # The text between matches: one piece more than there are matches.
    gaps = F.split(text, rule.pattern, -1)
    sizes = F.transform(
        F.arrays_zip(matches.alias("match"), parts.alias("part"), F.slice(gaps, 1, F.size(matches)).alias("gap")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"), F.length(m["part"]).alias("part")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        span = F.array(F.struct(begin.alias("start"), (begin + m["match"]).alias("end")))
        found = F.when(m["part"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + m["match"]).alias("at"), found.alias("spans"))

    found = F.aggregate(sizes, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def rule_key(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def unseen_texts(texts: DataFrame, ledger: DataFrame, rules: int) -> DataFrame:
    """The distinct ``texts`` (``blob``, ``text``) for which ``ledger`` lacks one of so many rules, with the ``known`` ones.

    Only addresses meet the ledger. Where it lacks few texts, all others are left where they were read.
    """
    seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    lacking = texts.select("blob").distinct().join(seen, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    lacking = stage_table(lacking.where(F.size("known") < rules), "unseen-blobs")
    if lacking.count() <= FEW_BLOBS:
        texts = texts.join(F.broadcast(lacking.select("blob")), "blob", "left_semi")
    # Copies of a text are combined in each task before they move.
    return texts.groupBy("blob").agg(F.first("text").alias("text")).join(lacking, "blob")


def scan(versions: DataFrame, path: Column, text: Column, ledger: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path`` and ``found`` (rule kind to spans) of every row, after adding to ``ledger`` what it lacks."""
    spark = versions.sparkSession
    ledger = ledger or scratch_path(spark, "secret-ledger")
    content = F.coalesce(text, F.lit(""))
    current = [rule_key(rule) for rule in rules]
    texts = versions.select(F.sha2(content, 256).alias("blob"), content.alias("text"))
    unseen = unseen_texts(texts, read_ledger(spark, ledger).where(F.col("rule").isin(current)), len(rules))
    pairs = [
        F.when(~F.array_contains("known", rule_key(rule)), F.struct(F.lit(rule_key(rule)).alias("rule"), find_spans(F.col("text"), rule).alias("spans")))
        for rule in rules
    ]
    unseen.select("blob", F.inline(F.array_compact(F.array(*pairs)))).write.mode("append").parquet(ledger)
    findings = read_ledger(spark, ledger).where(F.col("rule").isin(current) & (F.size("spans") > 0))
    paths = versions.select(path.alias("path"), F.sha2(content, 256).alias("blob"))
    # Two scans at once may both have added a text; its spans are the same.
    by_blob = findings.groupBy("blob").agg(F.map_from_entries(F.collect_set(F.struct(F.substring_index("rule", "@", 1), "spans"))).alias("found"))
    return paths.join(by_blob, "blob", "left").drop("blob")


def written_spans(found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """All spans as ``kind:start:end``, by start and then in the order of the rules, comma-joined."""

    def numbered(n: int, kind: str) -> Column:
        def written(s: Column) -> Column:
            return F.struct(s["start"].alias("start"), F.lit(n).alias("n"), F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text"))

        return F.transform(F.coalesce(found[kind], F.array().cast(SPANS)), written)

    each = F.concat(*[numbered(n, rule.kind) for n, rule in enumerate(rules)])
    return F.array_join(F.transform(F.array_sort(each), lambda s: s["text"]), ",")


def span_count(found: Column, kind: str) -> Column:
    return F.coalesce(F.size(F.coalesce(found[kind], F.array().cast(SPANS))), F.lit(0)).cast("long")
