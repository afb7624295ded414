"""Headered CSV files read with every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_text(
    spark: SparkSession, path: str, index_name: str | None = "entry_id", multi_line: bool = False
) -> DataFrame:
    """Read headered CSV with no type inference: every column is a string, an empty field NULL.

    A column without a header name (a row-index column written by many tools) arrives as ``_c0``;
    it is renamed to ``index_name`` when one is given. Quotes within a quoted field are doubled;
    backslashes are plain text. ``multi_line`` accepts line breaks within quotes, at the price of
    reading each file in one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    if index_name and "_c0" in df.columns and index_name not in df.columns:
        df = df.withColumnRenamed("_c0", index_name)
    return df
