"""chanlake: daily video-channel statistics as rerunnable Spark jobs.

Raw CSV deliveries are cleaned and landed per day, loaded into a day-partitioned
bronze history, reduced to a deduplicated silver table, and modelled as a gold
star schema (three dimensions and a fact) with three marts and three reports.
Every step is a function from DataFrames to DataFrames; I/O sits at the edges.
"""

__version__ = "0.1.0"
