"""Text expressions for product search. Japanese has no spaces, so it is indexed by character bigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
)

_WORD = "[A-Za-z0-9]+"
_JAPANESE = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]"  # kana and kanji

# The lookahead captures a token while the match consumes one word or one character, so bigrams overlap.
_TOKEN = (
    f"(?=({_WORD}|{_JAPANESE}{{2}}|(?<!{_JAPANESE}){_JAPANESE}))(?:{_WORD}|{_JAPANESE})"
)


def tokens(text: Column | str) -> Column:
    """Tokenize into lowercase ASCII words, Japanese bigrams and isolated Japanese characters, in text order."""
    return transform(regexp_extract_all(text, lit(_TOKEN), 1), lower)


def literal_grams(text: Column | str) -> Column:
    """Return the distinct character unigrams and bigrams that contain no wildcard, plus the empty string."""
    unigrams = regexp_extract_all(text, lit("[^%_]"), 0)
    bigrams = regexp_extract_all(text, lit("(?=([^%_]{2}))[^%_]"), 1)
    return array_distinct(concat(array(lit("")), unigrams, bigrams))


def wildcard_regex(keyword: Column | str) -> Column:
    """Build a regex that searches for ``keyword``, where ``%`` matches any substring and ``_`` any one character.

    Each ``%``-delimited segment is an atomic group that matches its first occurrence, which prevents catastrophic
    backtracking.
    """
    escaped = translate(
        regexp_replace(keyword, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    return concat(
        lit("(?s)^(?>.*?"), replace(escaped, lit("%"), lit(")(?>.*?")), lit(")")
    )
