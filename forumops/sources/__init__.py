"""Readers and writers: parquet tables, XML export lines, nested documents, key/value
report lines, the comment generator and text/XML/binned sinks."""
