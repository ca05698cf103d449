"""Structured Streaming jobs that update stored tables incrementally.

Readings can arrive days late and clock resets can shift timestamps by decades, so watermarks can't safely evict state.
Jobs keep their state in tables instead, mostly partitioned by date, and a micro-batch reads only affected partitions.
"""
