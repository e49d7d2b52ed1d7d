"""Incremental (Structured Streaming) versions of selected marts and tables.

Each job reads arriving files with a declared schema, keeps its progress and
state in a checkpoint under the shared ``spark.checkpoint.dir`` and writes a
table.  Writes are idempotent per micro-batch, so a restart that replays the
last batch neither loses nor double-counts rows.
"""
