"""Extract job posting fields from free-text channel messages."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta import vocabulary
from vacanta.functions.matching import classify
from vacanta.functions.text import (
    HORIZONTAL_SPACES,
    INLINE_SPACES,
    LINE_BREAKS,
    WHITE_SPACE,
    character_class,
    trim,
)
from vacanta.vocabulary import KeywordRule

MIN_TITLE_LENGTH = 6
MAX_TITLE_LENGTH = 120
MAX_COMPANY_LENGTH = 100
MIN_AMOUNT = 100

_LINE_BREAK_CHARS = character_class(LINE_BREAKS)
_WHITESPACE_CHARS = character_class(WHITE_SPACE)
_INDENT_PATTERN = f"[{character_class(INLINE_SPACES)}]*+"
_HEADLINE_PATTERN = (
    rf"(?:\A|[{_LINE_BREAK_CHARS}]){_INDENT_PATTERN}[{vocabulary.HEADLINE_MARKS}]*+{_INDENT_PATTERN}"
    rf"([^{_LINE_BREAK_CHARS}]{{{MIN_TITLE_LENGTH - 1},}}[^{_WHITESPACE_CHARS}])"
)
# Four or more digits or spaces, starting and ending with a digit, e.g. "1 200 000".
_AMOUNT_PATTERN = f"[0-9][0-9{character_class(HORIZONTAL_SPACES)}]{{2,}}[0-9]"


def extract_headline(text: Column) -> Column:
    """Extract the first line long enough to be a job title after stripping leading markers."""
    line = F.regexp_extract(text, _HEADLINE_PATTERN, 1)
    return F.nullif(F.substring(line, 1, MAX_TITLE_LENGTH), F.lit(""))


def company(
    text: Column, lower_text: Column, labels: Sequence[str] = vocabulary.COMPANY_LABELS
) -> Column:
    """Extract the rest of the line after a label such as "Company:", trying ``labels`` in order.

    A cheap substring check on ``lower_text`` skips the regex for labels that are not present.
    """

    def extract_after_label(label: str) -> Column:
        value = F.regexp_extract(
            text, rf"(?iu:{re.escape(label)})[:{_WHITESPACE_CHARS}]++([^\n]+)", 1
        )
        return F.nullif(F.when(lower_text.contains(label), value), F.lit(""))

    return F.substring(
        trim(F.coalesce(*map(extract_after_label, labels))), 1, MAX_COMPANY_LENGTH
    )


def location(
    lower_text: Column, locations: Sequence[str] = vocabulary.MESSAGE_LOCATIONS
) -> Column:
    """Return the first of ``locations`` found in the lowercased text, spelled as listed."""
    return classify(
        lower_text,
        [KeywordRule(name, (name.lower(),)) for name in locations],
        default=None,
    )


def extract_currency(lower_text: Column) -> Column:
    """Return the currency whose symbol or name appears in the lowercased text, or null."""
    return classify(lower_text, vocabulary.MESSAGE_CURRENCY_RULES, default=None)


def extract_amounts(text: Column) -> Column:
    """Extract candidate salary amounts in order of appearance.

    Years and phone numbers are not filtered out here; the warehouse quality checks flag them.
    """
    matches = F.regexp_extract_all(text, F.lit(_AMOUNT_PATTERN), 0)
    amounts = F.transform(
        matches,
        lambda digits: F.regexp_replace(digits, "[^0-9]", "").try_cast("decimal(38,0)"),
    )
    return F.filter(amounts, lambda amount: amount >= MIN_AMOUNT).cast("array<double>")
