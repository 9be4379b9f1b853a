"""Who answers whom in the comments below a post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumops.operators.snapshot import current_users, drop_copies
from forumops.sources.tables import read_table


def _spoken_name(name: Column) -> Column:
    """A name as people mention it: lower case, no white space, no punctuation at the end."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), "[ \\t\\r\\n]", ""), "[,.:;!?]+$", "")


def comment_reply_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each @name in a comment, the latest earlier comment on that post by someone of that name.

    Mentions and comments meet in one ordered window for each post and name, so a busy post is
    spread by its names and no pairs of comments are formed.
    """
    comments = drop_copies(read_table(spark, data_dir, "comment_feed").select("Id", "PostId", "CreationDate", "UserId", "UserDisplayName", "Text"))
    users = current_users(read_table(spark, data_dir, "users").select("Id", "DisplayName", "LastAccessDate"))
    users = users.select(F.col("Id").alias("_user"), "DisplayName")
    author = F.when(F.col("_user").isNotNull(), F.col("DisplayName")).otherwise(F.col("UserDisplayName"))
    place = ["PostId", "CreationDate", "Id"]
    written = comments.select(*place, "UserId", "UserDisplayName").join(users, F.col("UserId") == F.col("_user"), "left").select(
        *place, _spoken_name(author).alias("name"), F.struct(F.col("Id").alias("id"), F.col("UserId").alias("user")).alias("comment"))
    found = F.regexp_extract_all("Text", F.lit("(?:^|[ \\t\\r\\n])@([^ \\t\\r\\n]+)"), 1)
    mentions = comments.select(*place, F.explode(F.array_distinct(F.transform(found, _spoken_name))).alias("name"))
    both = mentions.withColumn("comment", F.lit(None).cast(written.schema["comment"].dataType)).unionByName(written).where("name <> ''")
    # A comment's mentions come before the comment itself, so it never answers itself.
    earlier = Window.partitionBy("PostId", "name").orderBy("CreationDate", "Id", F.col("comment").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    linked = both.withColumn("reply_to", F.last("comment", ignorenulls=True).over(earlier)).where(F.col("comment").isNull())
    return linked.select("Id", "PostId", F.col("name").alias("mention"), F.col("reply_to.id").alias("reply_to_id"), F.col("reply_to.user").alias("reply_to_user"))
