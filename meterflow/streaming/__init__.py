"""Structured Streaming: sources, watermarked window aggregations, sinks and ingest.

Streams keep their progress and state in a checkpoint folder; file sinks
commit each micro-batch once through their metadata log, so a restarted query
neither loses nor repeats output.
"""
