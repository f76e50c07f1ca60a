"""Warehouse jobs over the retail feeds.

Every job takes ``(spark, source_dir)`` (plus optional settings), reads the
raw feeds below ``source_dir`` with declared schemas, and returns the table it
produces as a DataFrame. Jobs that load a warehouse table write it through a
``Warehouse`` (default: a fresh run folder below the session's warehouse
directory) and return the table as read back.
"""
