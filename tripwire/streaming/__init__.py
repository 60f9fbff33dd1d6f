"""Structured Streaming versions of the detectors and monitors.

Feeds are read with ``readStream`` from parquet folders and processed in
micro-batches with ``foreachBatch``.  Each micro-batch is merged into keyed
state tables and only the groups it touches (users, or hour windows) are
recomputed.  Event-time watermarks are not used: the login feed carries clocks
years ahead of real time, which would push any watermark forward and discard
the ordinary rows that follow, and rows may arrive days late.  Keyed state with
exact recomputation counts late rows as if on time.
"""
