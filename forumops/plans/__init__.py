"""The named jobs. Each is a function (spark, data_dir, **parameters) -> DataFrame reading
<data_dir>/<table>.parquet; run_* companions write the job's files. sql/ holds DuckDB SQL
stating the expected result of the jobs that have an exact one."""
