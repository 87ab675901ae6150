"""lakehop: a metadata-driven ingestion and analysis engine for event streams on Spark.

Raw topic records land in date-partitioned bronze tables, control rows and JSON specs
turn them into silver tables (filter, deduplicate, parse, explode, project, append or
upsert), and a set of batch jobs answers rollup, freshness and data-quality questions.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
