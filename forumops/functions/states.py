"""US state labels found in free-text locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumops.functions.text import pieces

# The 50 US state postal codes, AL to WY (with SD, without DC).
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

NULL_OR_EMPTY = "Null or Empty"
UNKNOWN = "Unknown"


def vocabulary_label(
    text: Column | str,
    vocabulary: tuple[str, ...] = US_STATES,
    unknown: str = UNKNOWN,
    missing: str = NULL_OR_EMPTY,
) -> Column:
    """The first white-space-separated piece exactly equal to a vocabulary entry.

    NULL or empty text gives ``missing``; text with no matching piece gives ``unknown``.
    Matching is exact and case-sensitive: ``ca`` and ``CA,`` do not match ``CA``.
    """
    col = F.col(text) if isinstance(text, str) else text
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    hit = F.get(F.filter(pieces(col), lambda p: F.array_contains(vocab, p)), 0)
    return (
        F.when(col.isNull() | (col == F.lit("")), F.lit(missing))
        .when(hit.isNotNull(), hit)
        .otherwise(F.lit(unknown))
    )
