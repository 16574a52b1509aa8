"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from gapline.operators.reshape import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """id row id_hash text_hash hash slot depth node root kept label draw start end anchor spans words item
position SCORE attention shard n_bytes secrets token_ids decoded kept_bytes component_id a.b""".split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering NULL, empty, blank and very long texts, NULL and duplicate IDs, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "x"),
        (9005, generate_text(9005, 30_000)),
        (9006, "naïve 😀 日本語 \x00 İSTANBUL"),
        (None, generate_text(9007, 60)),
        (None, generate_text(9008, 60)),
        (None, None),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9011, 60)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(
        spark,
        [(doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, NULL-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
