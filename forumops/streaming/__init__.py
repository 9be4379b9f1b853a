"""Structured Streaming jobs over arriving comment and export files, restartable loads and
snapshot upserts. Results are kept as committed changelogs (see changelog.py)."""
