"""Tests for text cleaning and term matching. The malformed inputs are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from tests.support import check_cases, evaluate_expression
from vacanta.functions import labels, matching, text
from vacanta.functions.skills import canonicalize_skills, skill_set
from vacanta.vocabulary import POSTING_SKILLS, KeywordRule


def generate_random_texts(tokens, count=2000, token_limit=12):
    rng = Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_normalize_whitespace_and_trim_match_python(spark):
    texts = generate_random_texts(
        [*text.WHITE_SPACE, *"    aя🔥\u200b\u180e\ufeff" * 3]
    )
    assert evaluate_expression(
        spark, text.normalize_whitespace(F.col("t")), t=texts
    ) == [" ".join(t.split()) for t in texts]
    assert evaluate_expression(spark, text.trim(F.col("t")), t=texts) == [
        t.strip() for t in texts
    ]


def test_only_exact_missing_value_markers_become_null(spark):
    cases = {
        "  Acme  Systems ": "Acme Systems",
        " nan\n": None,
        "None": None,
        "NaN": "NaN",
    }
    check_cases(spark, text.clean_field, cases | {" ": "", None: None})


def test_strip_html(spark):
    cases = {
        "<p>Hello <b>world</b></p>": "Hello world",
        "one<br\n/>two": "one two",
        "a <> b < c": "a <> b < c",
        "1 < 2 <i>ok": "1 ok",
        "&lt;b&gt; <style>p {}</style>": "&lt;b&gt; p {}",
        "": "",
        None: "",
    }
    check_cases(spark, text.strip_html, cases)


def test_long_texts_are_not_truncated(spark):
    html = "<p> </p>\n" * 100_000 + "word " * 100_000 + "<b>Kafka</b>" + " <" * 200_000
    matched_terms = matching.whole_terms(
        F.lower(text.strip_html(F.col("t"))), POSTING_SKILLS
    )
    assert evaluate_expression(spark, matched_terms, t=[html]) == [["kafka"]]


def test_whole_terms_matches_per_term_regex_search(spark):
    terms = ["sql server", "sql", "server", "r", "c++", "c", "power bi", "bi", "1с"]
    texts = generate_random_texts([*terms, *"     -_+я²𝐀🔥\n", "power", "my"])
    expected = [
        [
            term
            for term in terms
            if re.search(rf"(?<!\w){re.escape(term)}(?!\w)", sample)
        ]
        for sample in texts
    ]
    assert (
        evaluate_expression(spark, matching.whole_terms(F.col("t"), terms), t=texts)
        == expected
    )


def test_empty_term_list_returns_no_matches(spark):
    for matcher in (matching.whole_terms, matching.contained_terms):
        assert evaluate_expression(spark, matcher(F.col("t"), []), t=["sql", None]) == [
            [],
            [],
        ]


def test_classify_uses_first_matching_rule(spark):
    rules = [
        KeywordRule("first", ("a.",), unless=("x",)),
        KeywordRule("second", ("a", "b")),
    ]
    cases = {
        "b a.": "first",
        "a. x": "second",
        "ab": "second",
        "z": "none",
        None: "none",
    }
    check_cases(spark, lambda value: matching.classify(value, rules, "none"), cases)


def test_work_mode(spark):
    cases = dict.fromkeys(["On Site", "onsite", "on-site"], "on-site")
    cases |= {
        "\xa0REMOTE ": "remote",
        "hybrid": "hybrid",
        "office": "unknown",
        None: "unknown",
    }
    check_cases(spark, labels.work_mode, cases)


def test_infers_seniority_from_title_only_when_missing(spark):
    stated_levels = ["Lead", "intern/junior", None, "", "unknown", None, None]
    titles = ["junior", "senior", "sr. dev", "internal auditor", "middle", "srx", None]
    result = evaluate_expression(
        spark, labels.infer_seniority(F.col("s"), F.col("t")), s=stated_levels, t=titles
    )
    assert result == ["Lead", "junior", "senior", "junior", "mid", "unknown", "unknown"]


def test_classify_role(spark):
    cases = {
        "Machine\tLearning / Data Engineer": "ML Engineer",
        "Analytics Engineer": "Data Engineer",
        "DevOps, ETL": "Data Engineer",
        "АНАЛИТИК  ДАННЫХ": "Data Analyst",
        "Финансовый аналитик данных": "Other",
        None: "Other",
    }
    check_cases(
        spark,
        lambda title: labels.role_category(labels.normalize_for_matching(title)),
        cases,
    )


def test_canonicalizes_and_deduplicates_skill_lists(spark):
    skill_lists = [
        ["TensorFlow 2", "scikit learn", "R", None, " Py\n", "python", "ms  sql"],
        None,
    ]
    assert evaluate_expression(
        spark, canonicalize_skills(F.col("skills")), skills=skill_lists
    ) == [
        ["tensorflow", "scikit-learn", "python", "ms  sql"],
        [],
    ]
    assert evaluate_expression(
        spark, skill_set(), skills=[["b", None, "a", "b"], None]
    ) == [["a", "b"], []]


def test_unigrams_and_bigrams(spark):
    cases = {"Go, go_ДА!": ["go", "да", "go go", "go да"], "one": ["one"], "—": []}
    check_cases(
        spark, lambda value: text.unigrams_and_bigrams(text.words(value)), cases
    )
