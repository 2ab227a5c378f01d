"""Runnable jobs: each function takes a SparkSession and a folder of tables.

``transform`` builds silver, the gold star schema, marts and reports from the
bronze history; ``ingest`` turns raw deliveries into that history;
``channel_queries`` holds single-operator queries over the same tables.
"""
