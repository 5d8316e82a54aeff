"""Tests that the trigram index returns the same matches as a brute-force regex search."""

import random
import re
import shutil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.functions.keywords import (
    MATCH_ALL_KEYWORD,
    NameMatcher,
    compile_keyword,
    required_trigrams,
)
from fundlake.operators.selection import first_matches
from fundlake.plans.portfolios import queries
from fundlake.sources import schemas
from tests.comparing import tuples
from tests.market import append_parquet_file, to_raw_table

REGEX_FRAGMENTS = [*"ab |()?*+.^$", "aba", "Bab", "abb"]
REGEX_FRAGMENTS += [
    r"\b",
    r"\)",
    r"\\",
    r"\x61",
    "[ab]",
    "{0,2}",
    "(?:",
    "(?!",
    "(?i)",
    "[^])]",
    "[|(]",
    "{,1}",
    "{",
]


@pytest.mark.filterwarnings("ignore::FutureWarning")
@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(REGEX_FRAGMENTS), max_size=7),
    st.lists(st.text("abAB )\né"), max_size=8),
)
def test_match_contains_all_trigrams_of_some_alternative(fragments, names):
    keyword = "".join(fragments)
    pattern = compile_keyword(keyword)
    alternatives = required_trigrams(keyword)
    assert bool(alternatives) == bool(pattern)
    for name in filter(pattern.search, names) if pattern else []:
        assert any(
            all(gram in name.lower() for gram in grams) for grams in alternatives
        )
    if pattern:
        assert_same_matches(keyword, names)


UNICODE_REGEX_FRAGMENTS = [
    *REGEX_FRAGMENTS,
    *"_éÉksİß{}]-\n",
    r"\B",
    r"\A",
    r"\Z",
    r"\1",
    r"\101",
    "{02}",
]
UNICODE_REGEX_FRAGMENTS += [
    r"\w",
    r"\W",
    r"\d",
    r"\D",
    r"\s",
    r"\S",
    r"[^\W\d]",
    "[à-ÿ]",
    "[a-z]",
]
UNICODE_REGEX_FRAGMENTS += [
    r"\N{DIGIT ONE}",
    r"\u00e9",
    "[[:alpha:]]",
    "(?s)",
    "(?a)",
    "(?i:",
    "(?#",
]
UNICODE_REGEX_FRAGMENTS += ["(?P<n>", "{,}"]
EDGE_CASE_CHARS = (
    "aB_1 éÉıſẞ٣²中{\n\x1c\N{KELVIN SIGN}\N{NO-BREAK SPACE}\N{COMBINING TILDE}"
)


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_matcher_agrees_with_re_on_random_inputs():
    rng = random.Random(0)
    names = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(5))) for _ in range(150)
    ]
    keywords = (
        "".join(rng.choices(UNICODE_REGEX_FRAGMENTS, k=rng.randrange(6)))
        for _ in range(4000)
    )
    for keyword in filter(compile_keyword, keywords):
        assert_same_matches(keyword, names)


def assert_same_matches(keyword, names):
    expected = [
        index for index, name in enumerate(names) if re.search(keyword, name, re.I)
    ]
    assert NameMatcher(names).first_matches(keyword, len(names)) == (
        expected,
        None,
    ), keyword


@pytest.mark.parametrize(
    ("keyword", "trigrams"),
    [
        ("Bond", [["bon", "ond"]]),
        ("(gilt|mid ?cap)", [["gil", "ilt"], ["cap", "mid"]]),
        (r"^tax.*out\)$", [["out", "tax"]]),
        ("ab|[xy]z+", [[MATCH_ALL_KEYWORD], [MATCH_ALL_KEYWORD]]),
        ("large[- ]cap", [["arg", "cap", "lar", "rge"]]),
        ("(?:large|mid) cap", [[" ca", "cap"]]),
        ("(?!bond)", [[MATCH_ALL_KEYWORD]]),
        ("cap (", []),
    ],
)
def test_extracts_required_trigrams_from_common_keywords(keyword, trigrams):
    assert required_trigrams(keyword) == trigrams


def test_sharded_search_matches_brute_force(frame):
    fund_houses = ("Axe", "Ørn", "Ka")
    categories = ("Bond", "Mid Cap", "1")
    names = [
        f"{fund_house} {category}"
        for fund_house in fund_houses
        for category in categories
    ]
    names += [
        "",
        "MİD",
        "taſk",
        "tas\N{KELVIN SIGN}",
        "line\nbreak",
        "x" * 500 + " bond",
    ]
    keywords = [
        "",
        "bond",
        "BOND$",
        "ørn m",
        "mid|task",
        "[0-9]",
        "e\nb",
        "a.",
        "zzz",
        "axe .*cap",
    ]
    expected = [
        (keyword, index)
        for keyword in sorted(keywords)
        for index in [
            i for i, name in enumerate(names) if re.search(keyword, name, re.I)
        ][:5]
    ]
    matches_df = first_matches(
        frame(
            [(keyword,) for keyword in [*keywords, "bond", "(", None]], "keyword string"
        ),
        frame(
            [(-index, name, index) for index, name in enumerate(names)],
            "amfi_code long, fund_name string, place long",
        ),
        count=5,
        shard_size=2,
    )
    assert tuples(matches_df.select("keyword", "place")) == expected


@pytest.mark.parametrize(
    "keyword", [r"(\w+ ?)+!|fund$", r"\b(\w+\s?)+!|\bfund\b", "([a-zé]+ ?)+!|nd"]
)
def test_matcher_avoids_catastrophic_backtracking_on_accented_names(keyword):
    name = "Société Générale Large Cap Equity Opportunities Growth Fund"
    names = ["wörd " * 400, name, name.replace("é", "e"), name.removesuffix("Fund")]
    assert NameMatcher(names).first_matches(keyword, 5) == ([1, 2], None)


def test_backtracking_search_stops_at_match_limit_or_reports_abort_index():
    matcher = NameMatcher(["word!", "-" * 300, "word " * 40, "word!"])
    assert matcher.first_matches(r"(\w+ ?)+(?=!)", 1) == ([0], None)
    assert matcher.first_matches(r"(\w+ ?)+(?=!)", 2) == ([0], 2)


def test_undecided_request_is_reported_without_blocking_others(
    spark, market_dir, tmp_path, caplog
):
    slow_regex = "(long ?|long )+(?=!)"
    keyword_lists = [
        ["bond", slow_regex, "liquid"],
        ["draft", slow_regex],
        ["large cap", r"(\w+ ?)+!"],
    ]
    raw_dir = shutil.copytree(
        market_dir, tmp_path / "raw", ignore=shutil.ignore_patterns("advice_*")
    )
    requests = [(i, None, None, keywords) for i, keywords in enumerate(keyword_lists)]
    append_parquet_file(
        raw_dir / "advice_requests.parquet",
        to_raw_table(schemas.ADVICE_REQUESTS, requests),
    )

    selected = tuples(
        queries.select_universe(spark, str(raw_dir)), "amfi_code", "source"
    )
    assert selected[:2] == [(2, "keyword"), (None, "undecided")]
    assert selected[2:9] == [(code, "keyword") for code in (50, 51, 52, 53, 54, 8, 1)]
    assert [source for _, source in selected[9:]] == ["fallback"] * 3
    summary_df = queries.portfolio_optimizer_run(spark, str(raw_dir)).select(
        "request_id", "status"
    )
    assert tuples(summary_df) == [(0, "undecided"), (1, "insufficient_data"), (2, "ok")]
    assert "too slow" in caplog.text
