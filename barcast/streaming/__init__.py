"""Structured Streaming jobs that incrementally update tables as trades, prices and forecasts arrive.

Jobs that need only a few values of state per symbol (`indicators`, `latest_rows`) use Spark's state
store. Jobs that must handle arbitrarily late data are objects with an `update(batch)` method, which
`runner.run_updates` calls for each micro-batch. They keep their state in a partitioned Parquet table,
and their updates are idempotent, so a micro-batch replayed after a restart neither drops nor
duplicates rows.
"""
