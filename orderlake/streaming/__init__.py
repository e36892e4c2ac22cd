"""Structured Streaming ingest of dated batches and running totals over what it stores."""

from orderlake.streaming.ingest import (
    RunningTotal,
    StreamIngest,
    category_sales_total,
    orders_per_day_total,
    read_batch_stream,
    start_ingest,
    stored_stream_table,
)

__all__ = [
    "RunningTotal",
    "StreamIngest",
    "category_sales_total",
    "orders_per_day_total",
    "read_batch_stream",
    "start_ingest",
    "stored_stream_table",
]
