"""Structured Streaming jobs that consume the bronze tables.

Rows can arrive weeks late and must still be counted, so no watermark could safely evict state. The
jobs therefore persist their state in warehouse tables instead of the executors' state store, and
each micro-batch recomputes only the part of the result that it can affect.

Each `follow_` function takes streams of bronze rows in ingestion order, processes all available
data and stops. `live` connects these functions to a running warehouse. Each `stream_` job replays
stored bronze tables through one of them and returns the final result.
"""
