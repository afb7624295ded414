"""loomkit: Spark-native analytics for text corpora, entity tables, sale feeds and web crawls.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst plans
and optimizes the whole chain; nothing runs until the caller asks for rows.

Subpackages:

- ``functions``: column expressions (tokenizing, URL hosts, header maps, lenient casts).
- ``sources``: readers and writers (text, CSV, Parquet, gzipped WARC archives).
- ``operators``: table-level operators grouped by workload.
- ``plans``: ready-made queries over a folder of tables, and batch jobs with command-line entry points.
- ``streaming``: Structured Streaming jobs over the sale feed.
"""

__version__ = "0.1.0"
