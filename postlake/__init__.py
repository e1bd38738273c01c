"""postlake: job-posting ingestion, loading and market reporting on Spark.

The package turns landed search-result pages into staging files, validates
and upserts staged records into a postings table, and computes the market
report (KPIs, rankings, monthly and daily series) as DataFrame operations.
"""

__version__ = "0.1.0"
