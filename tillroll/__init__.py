"""Daily retail KPIs from vendor file deliveries, on Spark.

Vendor files land as rows of a ``deliveries`` table (one per file arrival) and
their lines as rows of ``delivery_rows``. The package turns them into typed
transaction lines, gates each trading day on line count and revenue, computes
revenue and transaction KPIs, stores day-partitioned silver, gold and dashboard
layers, and reports on deliveries, data quality and revenue trends, in batch
over any date range or as a Structured Streaming job.
"""
