"""DuckDB SQL that states the result of a query, one ``<query name>.sql`` file each.

Each statement reads the raw tables under their own names (``corpus_lines``, ``creatures``,
``trade_messages``, ``crawl_records``) and returns the query's columns. They serve as independent
checks of the Spark queries; queries whose semantics SQL cannot state exactly (HTML parsing,
strict URI hosts, approximations) have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
