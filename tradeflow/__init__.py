"""tradeflow: trade-flow analytics on Spark.

Trades become millisecond ticks, ticks are split into volume tiers, and each
tier gets a running volume, a cumulative volume delta (CVD) and its z-score.
Around that core sit ingestion of raw venue CSV files, validation and
quarantine, per-file backfills, incremental and streaming maintenance of the
tick table, and a set of feed-quality and activity reports.

Transformations take and return DataFrames.  They are lazy, with two
exceptions that run Spark jobs when called: the blocked running-sum operators
checkpoint their windowed rows (and a small per-block table) to
``spark.checkpoint.dir``, and model fitting runs its iterations.  The job
functions (``*_job``) read tables from a folder and write results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
