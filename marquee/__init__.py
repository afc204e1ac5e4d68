"""marquee: film-catalogue analytics on Spark.

Landed film documents are cleaned into a flat, year-partitioned catalogue;
rankings, searches, summaries, chart tables and the KPI report are lazy
DataFrame operators over that catalogue.  Every operator is written with
Spark's built-in functions so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
