"""Whitespace normalization, HTML stripping and tokenization for Unicode text."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, grouped by type. The separators U+001C to U+001F also count as whitespace.
LINE_BREAKS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"
_SPACE_SEPARATORS = (
    " \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
_SEPARATORS = _SPACE_SEPARATORS + "\u2028\u2029"
HORIZONTAL_SPACES = _SPACE_SEPARATORS + "\t"
INLINE_SPACES = HORIZONTAL_SPACES + "\x1f"
WHITE_SPACE = INLINE_SPACES + LINE_BREAKS

# Placeholders left by upstream exports that convert missing values to strings.
MISSING_MARKERS = ("nan", "None")


def character_class(characters: Iterable[str]) -> str:
    """Build a regex character class for ``characters``, without the enclosing brackets.

    Java tests characters outside Latin-1 one by one, but tests a category in a single step, so
    a Unicode separator category is used whenever all of its members are included.
    """
    char_set = set(characters)
    for category, members in (("Z", _SEPARATORS), ("Zs", _SPACE_SEPARATORS)):
        if char_set >= set(members):
            return rf"\p{{{category}}}" + character_class(char_set - set(members))
    return "".join(rf"\x{{{ord(character):x}}}" for character in sorted(char_set))


_WHITESPACE_PATTERN = f"[{character_class(WHITE_SPACE)}]"
# Match any whitespace run except a single space, which needs no change and is by far most common.
_IRREGULAR_WHITESPACE_PATTERN = (
    f"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<! ))"
)
# Each match is anchored to the end of the previous one, so the search stops at the first
# unclosed "<". Retrying from every later "<" would take quadratic time.
_TEXT_AND_TAG_PATTERN = r"\G([^<]*+(?:<>[^<]*+)*+)<[^>]++>"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def clean_field(text: Column) -> Column:
    """Normalize whitespace in a title, company or location, and map ``MISSING_MARKERS`` to null."""
    return reduce(F.nullif, map(F.lit, MISSING_MARKERS), normalize_whitespace(text))


def strip_html(html: Column) -> Column:
    """Replace HTML tags with spaces and normalize whitespace.

    HTML entities are not decoded, and null input returns an empty string.
    """
    return F.coalesce(
        normalize_whitespace(F.regexp_replace(html, _TEXT_AND_TAG_PATTERN, "$1 ")),
        F.lit(""),
    )


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the distinct unigrams of a token array, followed by its distinct bigrams."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.transform(
        next_tokens, lambda token, i: F.concat_ws(" ", F.get(tokens, i), token)
    )
    return F.array_union(tokens, bigrams)
