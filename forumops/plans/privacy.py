"""Copies of the forum tables for release, without account ids and names but with all links."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumops.sources.tables import read_table


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hex, NULL for NULL; it can't be computed without the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymize(spark: SparkSession, data_dir: str, secret: str) -> dict[str, DataFrame]:
    """The users, posts and comments copies.

    Each account id becomes a pseudonym, the same in all tables. An author known only by a display
    name gets one as well, never that of an id. Names and locations are removed; texts stay as they are.
    """
    def account(column: str) -> Column:
        return keyed_digest(F.concat(F.lit("id:"), F.col(column).cast("string")), secret)

    def author(user: str, name: str) -> Column:
        named = F.when(F.col(name) != "", keyed_digest(F.concat(F.lit("name:"), F.col(name)), secret))
        return F.coalesce(account(user), named)

    users, posts, comments = (read_table(spark, data_dir, t) for t in ("users", "posts", "comments"))
    return {
        "users": users.withColumn("account", account("Id")).drop("Id", "DisplayName", "Location"),
        "posts": posts.withColumns({"author": author("OwnerUserId", "OwnerDisplayName"), "last_editor": account("LastEditorUserId")}).drop(
            "OwnerUserId", "OwnerDisplayName", "LastEditorUserId"),
        "comments": comments.withColumn("author", author("UserId", "UserDisplayName")).drop("UserId", "UserDisplayName"),
    }


def pseudonymize_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The comments copy. Without a secret a new random one is used, so that the pseudonyms can't be
    linked to those of any other export."""
    return pseudonymize(spark, data_dir, secret or secrets.token_hex(32))["comments"]


def run_pseudonymize_export(spark: SparkSession, data_dir: str, out_path: str, secret: str | None = None) -> None:
    """Write the three copies to ``users/``, ``posts/`` and ``comments/``, all with one secret."""
    for name, copy in pseudonymize(spark, data_dir, secret or secrets.token_hex(32)).items():
        copy.write.parquet(f"{out_path}/{name}")
