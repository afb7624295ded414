"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from loomkit.plans import sales, streams, tabular, text, web
from loomkit.plans.reference_sql import reference_sql

from compare import diff

QUERIES = {
    "line_count": text.line_count,
    "char_count_job": text.char_count,
    "term_count_job": text.term_count,
    "grep_count_job": text.grep_count,
    "line_tokens": text.line_tokens,
    "line_word_pairs": text.line_word_pairs,
    "cooccurrence_counts": text.cooccurrence_counts,
    "pair_stats": text.pair_stats,
    "top_pairs": text.top_pairs,
    "top_pairs_for_word": text.top_pairs_for_word,
    "word_line_counts": text.word_line_counts,
    "sentence_cooccurrence_counts": text.sentence_cooccurrence_counts,
    "nonnull_count_by_group": tabular.nonnull_count_by_group,
    "filtered_value_counts": tabular.filtered_value_counts,
    "filter_project": tabular.filter_project,
    "derive_product": tabular.derive_product,
    "classify_threshold": tabular.classify_threshold,
    "value_histogram": tabular.value_histogram,
    "class_counts": tabular.class_counts,
    "first_rows": tabular.first_rows,
    "parse_sales": sales.parse_sales,
    "parse_listings": sales.parse_listings,
    "material_sales_count": sales.material_sales_count,
    "item_sales_counts": sales.item_sales_counts,
    "item_revenue": sales.item_revenue,
    "price_baseline": sales.price_baseline,
    "below_baseline": sales.below_baseline,
    "bargain_summary": sales.bargain_summary,
    "unparsed_messages": sales.unparsed_messages,
    "item_price_profile": sales.item_price_profile,
    "sales_capture_job": streams.sales_capture_job,
    "feed_raw_ingest_stream": streams.feed_raw_ingest_stream,
    "bargain_alert_stream_job": streams.bargain_alert_stream_job,
    "running_price_baseline_stream": streams.running_price_baseline_stream,
    "http_responses": web.http_responses,
    "page_years": web.page_years,
}
TABLES = ("corpus_lines", "creatures", "trade_messages", "crawl_records", "host_suffixes")


def test_every_reference_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)


def _duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    expected = _duck(path).execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, path).collect()]
    assert not diff(got, expected), diff(got, expected)
