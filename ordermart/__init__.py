"""ordermart: marketplace order data on Spark, from raw exports to gold tables and reports.

Subpackages:
    sources    reading raw exports, writing and reading layer tables
    functions  column expressions: strict parsing, exact sums, rates, labels
    operators  table operators: checked broadcast joins, ranking, quantiles,
               upserts, graph algorithms
    plans      silver, gold, analyses and reports over the raw sources
    streaming  the order change feed as Structured Streaming jobs
"""
