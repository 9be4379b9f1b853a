"""Jobs over the posts table: ownership, tags, words, links, bins, answers and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.functions.text import WHITESPACE_CLASS, links, tag_names, words
from forumops.operators import aggregates, joins, layout, similarity
from forumops.operators.snapshot import drop_copies
from forumops.sources import sinks
from forumops.sources.tables import POSTS, read_table

POST_COLUMNS = POSTS.fieldNames()


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def posts_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post rows per non-NULL OwnerUserId (owners missing from users included)."""
    return aggregates.count_by_key(_posts(spark, data_dir).select("OwnerUserId"), "OwnerUserId", "n_posts")


def mean_posts_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: owned posts, distinct owners and posts per owner."""
    return aggregates.mean_rows_per_key(posts_per_owner(spark, data_dir), "n_posts",
                                        ("total_posts", "owners", "mean_posts"))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Id, tag) per tag occurrence, lower-cased."""
    p = _posts(spark, data_dir).select("Id", "Tags")
    return p.select("Id", F.explode(tag_names("Tags")).alias("tag"))


def post_distinct_words(spark: SparkSession, data_dir: str, fold_case: bool = False) -> DataFrame:
    """Distinct (Id, word) of post bodies, words split at white space."""
    p = _posts(spark, data_dir).select("Id", "Body")
    return p.select("Id", F.explode(words("Body", fold_case)).alias("word")).distinct()


def post_wikipedia_links(spark: SparkSession, data_dir: str, contains: str = "wikipedia.") -> DataFrame:
    """(Id, url) for each ``<a href="...">`` link whose URL contains ``contains``."""
    p = _posts(spark, data_dir).select("Id", "Body")
    return p.select("Id", F.explode(links("Body", contains)).alias("url"))


def _answer_links(spark: SparkSession, data_dir: str, contains: str) -> DataFrame:
    p = _posts(spark, data_dir).select("Id", "PostTypeId", "Body").filter(~F.col("PostTypeId").eqNullSafe(F.lit(1)))
    return p.select("Id", F.explode(links("Body", contains)).alias("url"))


def wikipedia_link_index(spark: SparkSession, data_dir: str, contains: str = "wikipedia.") -> DataFrame:
    """For each URL linked from non-question posts, the ascending ids of every link occurrence."""
    idx = aggregates.inverted_index(_answer_links(spark, data_dir, contains), "url", "Id", False, "post_ids")
    return idx.select("url", "post_ids")


def run_wikipedia_link_index(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``url TAB ids`` lines."""
    idx = wikipedia_link_index(spark, data_dir)
    sinks.write_kv_text(idx, out_path, F.col("url"), F.col("post_ids"))


def wikipedia_link_post_sets(spark: SparkSession, data_dir: str, contains: str = "wikipedia.") -> DataFrame:
    """For each URL linked from non-question posts, the ascending distinct ids and their number."""
    idx = aggregates.inverted_index(_answer_links(spark, data_dir, contains), "url", "Id", True, "post_ids")
    return idx.select("url", "post_ids", F.col("_n").alias("n_posts"))


BIN_TAGS = ("hadoop", "pig", "hive", "hbase")
BIN_KEYWORDS = {"hadoop-post": "hadoop"}


def posts_by_tag_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post row, bin): ``<tag>-tag`` bins and 'hadoop-post' for tagged posts."""
    p = _posts(spark, data_dir)
    return layout.bin_by_tags(p, tag_names("Tags"), F.col("Body"), BIN_TAGS, BIN_KEYWORDS)


def run_posts_by_tag_bins(spark: SparkSession, data_dir: str, out_path: str) -> dict[str, int]:
    """Write one folder per bin and return each bin's row count."""
    bins = [*[f"{tag}-tag" for tag in BIN_TAGS], *BIN_KEYWORDS]
    return sinks.write_bins(posts_by_tag_bins(spark, data_dir), out_path, "bin", bins=bins)


def tag_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions and distinct askers per lower-cased tag."""
    q = _posts(spark, data_dir).select("Id", "PostTypeId", "Tags", "OwnerUserId").filter(F.col("PostTypeId") == 1)
    t = q.select("Id", "OwnerUserId", F.explode(tag_names("Tags")).alias("tag"))
    return t.groupBy("tag").agg(F.count_distinct("Id").alias("n_questions"),
                                F.count_distinct("OwnerUserId").alias("n_owners"))


def first_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answered question, the earliest answer (ties by Id) and the delay in seconds."""
    p = _posts(spark, data_dir).select("Id", "PostTypeId", "ParentId", "CreationDate")
    questions = drop_copies(p.filter(F.col("PostTypeId") == 1)).select(
        F.col("Id"), F.col("CreationDate").alias("q_time"))
    answers = p.filter((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
    first = answers.groupBy("ParentId").agg(F.min(F.struct("CreationDate", "Id")).alias("_a"))
    joined = questions.join(first, questions["Id"] == first["ParentId"])
    delay = F.timestamp_diff("MICROSECOND", F.col("q_time"), F.col("_a.CreationDate")) / F.lit(1_000_000.0)
    return joined.select("Id", F.col("_a.Id").alias("first_answer_id"), delay.cast("double").alias("delay_seconds"))


def similar_post_pairs(spark: SparkSession, data_dir: str, min_shared: int = 13) -> DataFrame:
    """Ordered pairs of distinct post ids whose bodies share at least ``min_shared`` words."""
    return similarity.similar_pairs(_posts(spark, data_dir).select("Id", "Body"), "Id", "Body", min_shared)


def post_pairs_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of post rows with different ids (quadratic by definition)."""
    ids = _posts(spark, data_dir).select("Id")
    left = ids.select(F.col("Id").alias("left_Id"))
    right = ids.select(F.col("Id").alias("right_Id"))
    return joins.cross_pairs(left, right, F.col("left_Id") != F.col("right_Id"))


def tag_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct lower-cased tags on the same question, with the number of distinct
    questions carrying both (tag_a < tag_b). Pairs are formed within one question's tags only,
    so the work per question is bounded by its own tag list."""
    q = drop_copies(_posts(spark, data_dir).select("Id", "PostTypeId", "Tags").filter(F.col("PostTypeId") == 1))
    tags = q.select("Id", F.array_sort(F.array_distinct(tag_names("Tags"))).alias("t"))
    pairs = tags.select("Id", F.explode(F.flatten(F.transform(
        "t", lambda a: F.transform(F.filter("t", lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    )).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("n_questions"))


def answer_score_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question with answers: its highest-scoring answer (ties by smaller Id), that
    score, and the number of distinct answers.

    The leader is a rank-1 window per question, which Spark limits partially before the
    shuffle, so a question with very many answers ships one candidate per task.
    """
    from pyspark.sql import Window

    p = drop_copies(_posts(spark, data_dir).select("Id", "PostTypeId", "ParentId", "Score"))
    questions = p.filter(F.col("PostTypeId") == 1).select(F.col("Id").alias("_q"))
    answers = p.filter((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
    w = Window.partitionBy("ParentId").orderBy(F.col("Score").desc_nulls_last(), F.col("Id").asc())
    leaders = answers.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "ParentId", F.col("Id").alias("top_answer_id"), F.col("Score").alias("top_score"))
    counts = answers.groupBy(F.col("ParentId").alias("_p")).agg(F.count(F.lit(1)).alias("n_answers"))
    out = leaders.join(counts, leaders["ParentId"] == counts["_p"]).join(questions, F.col("ParentId") == F.col("_q"))
    return out.select(F.col("ParentId").alias("Id"), "top_answer_id", "top_score", "n_answers")


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per last editor: the distinct posts they edited last, and the latest LastActivityDate
    among those posts. Editors missing from users are kept."""
    p = drop_copies(_posts(spark, data_dir).select("Id", "LastEditorUserId", "LastActivityDate"))
    return p.filter(F.col("LastEditorUserId").isNotNull()).groupBy("LastEditorUserId").agg(
        F.count(F.lit(1)).alias("n_posts"), F.max("LastActivityDate").alias("last_activity"))


def tag_favorite_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased tag: the question with the highest FavoriteCount (NULL lowest, ties by
    smaller Id) and that count. A rank-1 window per tag, limited partially before the shuffle,
    so a very common tag ships one candidate per task."""
    from pyspark.sql import Window

    q = drop_copies(_posts(spark, data_dir).select("Id", "PostTypeId", "Tags", "FavoriteCount").filter(
        F.col("PostTypeId") == 1))
    t = q.select("Id", "FavoriteCount", F.explode(F.array_distinct(tag_names("Tags"))).alias("tag"))
    w = Window.partitionBy("tag").orderBy(F.col("FavoriteCount").desc_nulls_last(), F.col("Id").asc())
    return t.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "tag", F.col("Id").alias("question_id"), F.col("FavoriteCount").alias("favorite_count"))


def copied_code_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, post_id, source_id): each post that holds a code block which an older post holds too, with
    the oldest such post (ties by smaller Id).

    White space is made even before blocks are compared. The oldest holder is found on digests, so code
    is only moved once, to meet it; holders of very common code are combined before the shuffle.
    """
    found = F.regexp_extract_all("Body", F.lit(r"(?s)<pre(?:\s[^>]*)?><code>(.*?)</code>"), 1)
    even = F.array_distinct(F.transform(found, lambda c: F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))))
    blocks = _posts(spark, data_dir).select("Id", "CreationDate", F.explode(even).alias("code")).where("code <> ''").withColumn("digest", F.sha2("code", 256))
    holders = blocks.groupBy("digest").agg(F.min(F.struct("CreationDate", "Id")).alias("oldest"), F.min("Id").alias("low"), F.max("Id").alias("high"))
    copied = holders.where("low < high").select("digest", F.col("oldest.Id").alias("source_id"))
    return blocks.join(copied, "digest").where("Id <> source_id").select("code", F.col("Id").alias("post_id"), "source_id").distinct()
