"""Structured Streaming jobs: running word counts, per-day category counts
(with and without a lateness cut-off) and stacked-classifier scoring.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again with the same folders resumes where it stopped.  Sinks are
exactly-once: either Spark's file sink (its commit log decides which files
count) or an append of (rows, batch id) whose readers keep each key's row
from the latest batch, so a replayed batch changes nothing.
"""
