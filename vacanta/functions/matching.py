"""Keyword matching and text classification with ordered rules.

Matching is case-sensitive, and most functions evaluate the text once per term. Callers should
put the lowercased text in a separate column so that it is computed only once.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanta.functions.constants import string_array_literal, map_literal
from vacanta.vocabulary import UNKNOWN, KeywordRule

# Java lookbehind only works on full code points if the pattern contains a character above U+FFFF,
# so the class includes one such letter in addition to the Unicode categories.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of ``terms`` as a substring; null for null text."""
    return reduce(or_, map(text.contains, terms), F.lit(False))


def contained_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the distinct ``terms`` that are substrings of the text, in the order given."""
    matches = [F.when(text.contains(term), term) for term in dict.fromkeys(terms)]
    return F.array_compact(F.array(*matches)) if matches else string_array_literal()


def whole_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the ``terms`` found as whole words, with no adjacent letter, digit or underscore.

    Matches are distinct and follow the order of ``terms``. Null text returns an empty array.
    The text is scanned once per group of non-overlapping terms rather than once per term.
    """
    group_matches = [
        F.regexp_extract_all(text, F.lit(_whole_term_pattern(group)))
        for group in _split_overlapping_terms(terms)
    ]
    matches = F.concat(*group_matches) if group_matches else string_array_literal()
    return F.array_intersect(
        string_array_literal(terms), F.coalesce(matches, string_array_literal())
    )


def _whole_term_pattern(terms: Sequence[str]) -> str:
    """Build a regex that captures whole terms in a lookahead, without consuming them.

    A cheap check on the first character runs first and rejects most positions.
    """
    suffixes_by_initial = defaultdict(list)
    for term in terms:
        suffixes_by_initial[re.escape(term[0])].append(re.escape(term[1:]))
    alternation = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    return f"(?=[{''.join(suffixes_by_initial)}])(?<!{_WORD_CHARACTER})(?=({alternation})(?!{_WORD_CHARACTER}))"


def _split_overlapping_terms(terms: Sequence[str]) -> list[list[str]]:
    """Separate terms that can match at the same position, such as "sql" and "sql server".

    A regex scan returns one term per position, so each group needs its own scan. Most term
    lists produce a single group.
    """
    groups = defaultdict(list)
    for term in terms:
        prefix_count = sum(
            bool(re.match(rf"{re.escape(other)}\W", term)) for other in terms
        )
        groups[prefix_count].append(term)
    return list(groups.values())


def classify(
    text: Column, rules: Sequence[KeywordRule], default: str | None = UNKNOWN
) -> Column:
    """Return the first matching rule's label, or ``default`` for no match or null text."""

    def apply_rule(rule: KeywordRule) -> Column:
        has_term = contains_any(text, rule.terms)
        return F.when(
            has_term & ~contains_any(text, rule.unless) if rule.unless else has_term,
            rule.label,
        )

    return F.coalesce(*map(apply_rule, rules), F.lit(default))


def translate(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, returning "unknown" for null or unmapped codes."""
    return F.coalesce(map_literal(labels)[code], F.lit(UNKNOWN))
