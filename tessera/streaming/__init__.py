"""Structured Streaming jobs: rating-line ingest, per-movie running stats,
frame-line parsing and background removal.

Every job reads files as they arrive (``readStream``), keeps its progress in a
checkpoint and writes each micro-batch to ``<table>/batch_id=<n>`` with
overwrite.  A micro-batch replayed after a failure rewrites the same folder,
so a restart loses nothing and duplicates nothing.
"""
