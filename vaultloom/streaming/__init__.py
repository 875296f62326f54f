"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

No job uses a watermark, so late-arriving rows are never dropped. Jobs that need per-client state
keep it in their output table, which avoids duplicating large state in a state store.
"""
