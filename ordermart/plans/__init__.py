"""Query plans over the order data: silver, gold, analyses and reports.

Each module holds pure DataFrame builders and ``*_job(spark, root)`` functions
that read the raw sources from a folder. Reference SQL for a query sits beside
its code as ``<query>.sql`` (see ``ordermart.reference``).
"""
