"""Structured Streaming jobs over topic logs.

Every job has a name and one checkpoint folder under the shared folder named
by ``spark.checkpoint.dir``; a restart resumes from the saved source position
and state. Results that change (counts, tables, bills) are written as
changelogs: one folder per micro-batch id, overwritten when a batch is
retried, so a replayed batch never doubles a row.
"""
