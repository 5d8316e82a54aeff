"""Regex matching for user keywords, and trigram extraction for index-based prefiltering."""

from __future__ import annotations

import re
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_union,
    lit,
    lower,
    regexp_extract_all,
    translate,
)

from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel for "no required trigram". It is included in the trigrams of every name.
MATCH_ALL_KEYWORD = ""

# Non-ASCII letters that match an ASCII letter case-insensitively, and their ASCII equivalents.
_CASE_FOLD_EQUIVALENTS = ("İıſ\N{KELVIN SIGN}", "iisk")

# Verbose mode and comments change the meaning of other characters, so no trigrams are extracted.
_COMMENT_OR_VERBOSE_FLAG = re.compile(r"\(\?(#|[-a-zA-Z]*x)")
_ESCAPE_OR_CLASS = re.compile(
    r"\\(?:x..|u.{4}|U.{8}|N\{.*?\}|\d+|.)|\[\^?+\]?+(?:\\.|[^\]])*\]", re.DOTALL
)
_COUNTED_REPEAT = re.compile(r"\{(?!\})[0-9]*,?[0-9]*\}")
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")
_TRIGRAM = r"(?=([ -~]{3}))"

# A regex token: an escape, a character class, a group opener, a counted repeat or one character.
_REGEX_TOKEN = re.compile(
    rf"{_ESCAPE_OR_CLASS.pattern}|\(\?(?:i\)|P<\w+>|.)|{_COUNTED_REPEAT.pattern}|.",
    re.DOTALL,
)
# Tokens that consume no characters, mapped to Arrow's regex syntax.
_STRUCTURAL_TOKENS = {
    token: token for token in (*"()|*+?^$", "(?:", r"\A", r"\b", r"\B")
}
_STRUCTURAL_TOKENS |= {r"\Z": "$", "(?i)": ""}
# Arrow's word boundaries are ASCII-only, so non-ASCII word characters are wrapped in underscores.
# The underscore itself is wrapped too, to keep the escaping unambiguous.
_ESCAPED_WORD_CHAR = re.compile(r"(?![0-9A-Za-z])\w")
_SEARCH_PREFIX = r"\A(?s:[^_]|_._)*?"
_NEVER_MATCH = r"[^\s\S]"

# CPU time limit for a backtracking search of one keyword against one name.
BACKTRACKING_TIMEOUT_SECONDS = 1.0


def compile_keyword(keyword: str) -> re.Pattern | None:
    """Compile a keyword as a case-insensitive regex, or return ``None`` if it is invalid."""
    try:
        return re.compile(keyword, re.IGNORECASE)
    except (re.error, ValueError, OverflowError, RecursionError):
        return None


class MatchResult(NamedTuple):
    """Indices of the matching names, and of the name on which the search timed out, if any."""

    places: list[int]
    undecided: int | None = None


class NameMatcher:
    """Match keywords against a list of names with ``re`` semantics, usually in linear time.

    Arrow's regex engine does not backtrack, but handles character classes and case differently.
    Each token is therefore expanded to the characters in the names that it matches under ``re``,
    and the expanded pattern is passed to Arrow.
    """

    def __init__(self, names: Sequence[str]) -> None:
        self._names = names
        self._alphabet = "".join(set().union(*names))
        self._wrapped = pa.array(
            [_ESCAPED_WORD_CHAR.sub(r"_\g<0>_", name) for name in names], pa.string()
        )
        # ``re`` treats ``\B`` and ``$`` differently for empty or newline-terminated names.
        self._odd_end = np.array([name[-1:] in ("", "\n") for name in names], bool)
        self._spelled = dict(_STRUCTURAL_TOKENS)

    def first_matches(self, keyword: str, count: int) -> MatchResult:
        """Find the first ``count`` names that match a keyword, which must be a valid regex.

        Keywords that need backtracking, such as lookaheads, get ``BACKTRACKING_TIMEOUT_SECONDS``
        per name. On timeout, the search stops and reports that name as undecided.
        """
        matched, needs_fallback = self._match_in_linear_time(keyword)
        indices = []
        with _timed_search(
            compile_keyword(keyword), BACKTRACKING_TIMEOUT_SECONDS
        ) as search:
            for index in np.flatnonzero(matched | needs_fallback).tolist():
                if len(indices) == count:
                    break
                try:
                    if not needs_fallback[index] or search(self._names[index]):
                        indices.append(index)
                except TimeoutError:
                    return MatchResult(indices, index)
        return MatchResult(indices)

    def _match_in_linear_time(self, keyword: str) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the names that match and those that need the ``re`` fallback."""
        tokens = _REGEX_TOKEN.findall(keyword)
        try:
            pattern = f"{_SEARCH_PREFIX}(?:{''.join(map(self._spell, tokens))})"
            matched = np.asarray(pc.match_substring_regex(self._wrapped, pattern))
        except ValueError:
            return np.zeros_like(self._odd_end), np.ones_like(self._odd_end)
        return matched, self._odd_end & ("$" in tokens or r"\B" in tokens)

    def _spell(self, token: str) -> str:
        """Translate a token to Arrow's syntax. Like Arrow, raises ``ValueError`` if unsupported."""
        if _COUNTED_REPEAT.fullmatch(token):
            min_count, comma, max_count = token[1:-1].partition(",")
            return f"{{{int(min_count or 0)}{comma}{max_count and int(max_count)}}}"
        if token not in self._spelled:
            if re.match(r"\(\?|\\\d", token):
                raise ValueError(f"{token} needs backtracking")
            plain, wrapped = "", ""
            for char in compile_keyword(token).findall(self._alphabet):
                if _ESCAPED_WORD_CHAR.match(char):
                    wrapped += rf"\x{{{ord(char):x}}}"
                else:
                    plain += rf"\x{{{ord(char):x}}}"
            alternation = "|".join(
                filter(None, [plain and f"[{plain}]", wrapped and f"_[{wrapped}]_"])
            )
            self._spelled[token] = f"(?:{alternation or _NEVER_MATCH})"
        return self._spelled[token]


def required_trigrams(keyword: str) -> list[list[str]]:
    """Return, for each alternative in a keyword, trigrams that any matching name must contain.

    An invalid keyword returns an empty list. Extraction is conservative: trigrams that are not
    guaranteed to appear are omitted.
    """
    if compile_keyword(keyword) is None:
        return []
    if _COMMENT_OR_VERBOSE_FLAG.search(keyword):
        return [[MATCH_ALL_KEYWORD]]
    # Replace everything except required literal characters with a dot.
    text = _COUNTED_REPEAT.sub("*", _ESCAPE_OR_CLASS.sub(".", keyword)).replace(
        "(?:", "("
    )
    if _INNERMOST_GROUP.fullmatch(text) and not text.startswith("(?"):
        text = text[1:-1]
    while "(" in text:
        text = _INNERMOST_GROUP.sub(".", text)
    text = re.sub(r"[^|][?*]+", ".", text)
    return [
        _literal_trigrams(alternative) or [MATCH_ALL_KEYWORD]
        for alternative in text.split("|")
    ]


def name_trigrams(name: Column) -> Column:
    """Return the distinct trigrams of a name, normalised to match :func:`required_trigrams`."""
    folded = lower(translate(name, *_CASE_FOLD_EQUIVALENTS))
    return array_union(
        regexp_extract_all(folded, lit(_TRIGRAM)), array(lit(MATCH_ALL_KEYWORD))
    )


def _literal_trigrams(alternative: str) -> list[str]:
    literals = re.split(r"[.+^$]", alternative)
    return sorted(
        {
            trigram.lower()
            for literal in literals
            for trigram in re.findall(_TRIGRAM, literal)
        }
    )


@contextmanager
def _timed_search(
    pattern: re.Pattern, seconds: float
) -> Iterator[Callable[[str], bool]]:
    """Yield a search function that raises ``TimeoutError`` after ``seconds`` of CPU per name."""

    def raise_timeout(*_: object) -> None:
        raise TimeoutError

    def search(name: str) -> bool:
        signal.setitimer(signal.ITIMER_VIRTUAL, seconds)
        try:
            return bool(pattern.search(name))
        finally:
            signal.setitimer(signal.ITIMER_VIRTUAL, 0)

    previous_handler = signal.signal(signal.SIGVTALRM, raise_timeout)
    try:
        yield search
    finally:
        signal.signal(signal.SIGVTALRM, previous_handler)
