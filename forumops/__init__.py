"""forumops: batch and streaming jobs over question-and-answer forum exports, built on Spark.

The package is organised by role:

* ``sources``   – readers (parquet tables, XML export lines, nested thread documents,
  key/value report lines, a seeded comment generator) and sinks (text reports, XML lines,
  binned folders).
* ``functions`` – column expressions shared by the jobs (user keys, words, links, tags,
  strict timestamps, XML escaping, US state codes).
* ``operators`` – DataFrame-to-DataFrame building blocks (aggregations, filters, joins,
  nesting, ordering and layout, snapshots, Bloom filters, similarity joins).
* ``plans``     – the named jobs: each reads the tables it needs from a folder and returns
  its result as a DataFrame; companion ``run_*`` functions also write the job's files.
* ``streaming`` – Structured Streaming versions of the comment jobs and of the ingest.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
