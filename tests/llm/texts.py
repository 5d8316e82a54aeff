"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": ["sk", "orn", "vik", "hal", "brø", "und", "fj", "gar"],
    "south": ["la", "mi", "ño", "ca", "re", "zu", "pe", "do"],
    "east": ["жи", "ва", "ко", "ст", "ры", "не", "лю", "да"],
}


def generate_words(count: int, seed: object = 0, language: str = "south") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def prose(count: int, seed: object = 0, language: str = "south") -> str:
    """Return ``count`` random words joined by spaces."""
    return " ".join(generate_words(count, seed, language))


# Exceeds the chunk size that tasks use to process text.
VERY_LONG_TEXT = prose(250_000, "long")
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\N{NO-BREAK SPACE}"),
    (4, "\0 12 %% \N{GRINNING FACE}"),
    (5, prose(30, "twice")),
    (5, prose(30, "twice")),
    (None, prose(30, "nameless")),
    (6, VERY_LONG_TEXT),
]
