"""Structured Streaming versions of the curate, rollup, scan and ingest jobs.

Each job keeps its progress (source offsets and any aggregate state) in a
checkpoint folder, so it can stop at any point and resume without losing or
repeating rows.
"""
