"""User keys: the account id when present, else the display name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(user_id: str = "UserId", display_name: str = "UserDisplayName") -> Column:
    """UserId as decimal text when not NULL, else a non-empty display name kept exactly.

    Ids and names never merge by type: an id ``8`` and a name ``'8'`` share a key only
    because their text is equal. NULL when neither is usable.
    """
    uid = F.col(user_id)
    name = F.col(display_name)
    return F.when(uid.isNotNull(), uid.cast("string")).when(
        name.isNotNull() & (name != F.lit("")), name
    )
