"""Structured Streaming jobs that incrementally update stored tables.

Claims are valid regardless of age, so there are no watermarks and late rows are never dropped.
Because state never expires, it is kept in tables rather than in executors' state stores: each
micro-batch reads the existing rows for its keys and writes only the rows it changes.
Those tables are sorted by key, so a small batch reads one page per key regardless of table size.
"""
