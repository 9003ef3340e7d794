"""orderlens: order-value analytics and statistics on Spark DataFrames.

The package loads raw marketplace extracts into keyed tables, rolls item rows
up to one fact row per order, and answers statistical questions about order
value (group comparisons, pairwise rankings, normality tests, distribution
fits, seasonal comparisons) as distributed DataFrame jobs.

Layout:
    sources    raw readers, load rules, ingestion, audits, sinks
    functions  column expressions: calendar features, special functions
    operators  reusable DataFrame operators: facts, ranks, tests, fits
    plans      end-to-end jobs taking (spark, source_dir)
    streaming  incremental loaders on Structured Streaming
"""

__version__ = "0.1.0"
