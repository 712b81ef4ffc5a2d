"""Batch jobs that read landing zone tables and write datasets and reports.

Jobs never overwrite their output, so each run needs a new output directory. Stores are the
exception: they are reused across runs and are append-only at the file level.
"""
