"""specrank: stored catalogue pages to ranked car shortlists, on Spark.

The library walks a car catalogue's link hierarchy over a table of stored
pages, extracts labelled values from the HTML into typed records, writes
them as JSON Lines and Parquet, and ranks a configurable shortlist by
weighted percentile buckets into a top-k report. Every stage is a
DataFrame operation; see ``specrank.jobs`` for runnable jobs.
"""

__version__ = "0.1.0"
