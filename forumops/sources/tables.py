"""Forum tables: their schemas and a reader for a folder of one-parquet-per-table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType, "int": T.IntegerType, "string": T.StringType, "double": T.DoubleType,
    "boolean": T.BooleanType, "date": T.DateType, "timestamp_ntz": T.TimestampNTZType,
    "timestamp": T.TimestampType,
}


def flat_schema(spec: str) -> T.StructType:
    """``"Id bigint, Text string"`` → a nullable StructType (flat fields only)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]()))
    return T.StructType(fields)

USERS = flat_schema(
    "Id bigint, Reputation int, CreationDate timestamp_ntz, DisplayName string, "
    "LastAccessDate timestamp_ntz, Location string, Views int"
)
POSTS = flat_schema(
    "Id bigint, PostTypeId int, ParentId bigint, AcceptedAnswerId bigint, "
    "CreationDate timestamp_ntz, Score int, ViewCount int, Body string, OwnerUserId bigint, "
    "OwnerDisplayName string, LastEditorUserId bigint, LastActivityDate timestamp_ntz, "
    "Title string, Tags string, AnswerCount int, CommentCount int, FavoriteCount int"
)
COMMENTS = flat_schema(
    "Id bigint, PostId bigint, Score int, Text string, CreationDate timestamp_ntz, "
    "UserId bigint, UserDisplayName string"
)

#: Comments with the time at which each one arrived.
COMMENT_FEED = T.StructType([*COMMENTS.fields, T.StructField("ArrivalDate", T.TimestampNTZType())])

SCHEMAS = {"users": USERS, "posts": POSTS, "comments": COMMENTS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/name.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its file order: ``_file`` and ``_row`` (row index within the file).

    The pair identifies a row whatever the cluster layout and the table's folder, so it can seed
    per-row choices and order batches in file order.
    """
    df = read_table(spark, data_dir, name)
    return df.select(
        "*",
        df["_metadata.file_name"].alias("_file"),
        df["_metadata.row_index"].alias("_row"),
    )
