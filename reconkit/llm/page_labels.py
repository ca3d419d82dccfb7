"""Cheap heuristic labels for fetched pages, used to train the URL filter to skip junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    transform,
)

# Words typical of gambling, pharmacy, loan and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
MAX_SYMBOL_RATIO = 0.08

# Matches scripts, styles, comments, tags and entities. As in a browser, unclosed markup extends to
# the end of the input.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*+>?|&#?\w{1,8};"
)
_SYMBOL_PATTERN = r"[#$%*|!=^~]"


def is_junk_page(html: Column) -> Column:
    """Flag pages with no visible text, a high symbol ratio or a spam word; null if not fetched."""

    def is_junk_text(text: Column) -> Column:
        is_noisy = regexp_count(text, lit(_SYMBOL_PATTERN)) > MAX_SYMBOL_RATIO * length(
            text
        )
        words = split(lower(text), "[^a-z]+")
        return (
            ~text.rlike(r"\S") | is_noisy | arrays_overlap(words, lit(list(SPAM_WORDS)))
        )

    # Transform a single-element array so the markup is stripped only once for all three checks.
    return transform(array(regexp_replace(html, _MARKUP_PATTERN, " ")), is_junk_text)[0]
