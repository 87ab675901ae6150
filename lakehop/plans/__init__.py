"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds one Parquet dataset per input table (topic_messages,
stream_commits, station_current, weather_pages, bronze_controls, silver_controls,
spec_files). Jobs that run streams write their tables and checkpoints under the
session's checkpoint directory and return what they wrote.
"""
