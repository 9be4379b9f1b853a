"""Writing small invented tables for tests: rows are dicts, missing columns are NULL."""

from __future__ import annotations

import datetime as dt
import os

from forumops.sources.tables import COMMENTS, POSTS, USERS, flat_schema

EXTRA = {
    "dump_lines": flat_schema("file string, line_no bigint, line string"),
    "thread_lines": flat_schema("doc_no bigint, line string"),
    "bin_lines": flat_schema("bin string, line string"),
    "vocab_lines": flat_schema("line_no bigint, line string"),
}
SCHEMAS = {"users": USERS, "posts": POSTS, "comments": COMMENTS, **EXTRA}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each ``name=[{...}, ...]`` as ``folder/name.parquet``; every table the jobs may
    read is written, empty when not given."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
