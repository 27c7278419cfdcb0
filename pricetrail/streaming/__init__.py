"""Structured Streaming jobs.

Arbitrarily late data must be included, which rules out watermarks, and without them Spark's
state store would grow without bound. These jobs keep their state in their target tables
instead, and each micro-batch reads only the partitions that it affects.
"""
