"""tallyho: Spark-native reporting jobs for a retail shop, a stock feed, a text corpus,
web access logs and a social-post feed.

Every job is a function from DataFrames to a DataFrame, so the same logic runs over
tables and, where Spark allows, over streams. ``tallyho.jobs`` wraps each job as a
``(spark, source_dir)`` callable and as a command-line entry point.
"""

__version__ = "0.1.0"
