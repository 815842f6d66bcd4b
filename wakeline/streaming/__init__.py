"""Structured Streaming jobs that incrementally update lake tables.

Reports can arrive a day late and must still be counted, so no job drops rows using a watermark. Spark's
state store is used when state is limited to one entry per aircraft or alert. Jobs that need per-report
state persist it in a ledger table in the lake, and each batch reads only the affected hourly partitions.

Batch processing is idempotent, so any batch can be replayed safely.
"""
