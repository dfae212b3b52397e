"""Helpers for building small test corpora. All words, texts and sources are synthetic."""

import random
import re
from itertools import product

from ebbtide.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeioé")
]
# Column names that the operators also use internally.
COLLIDING_COLUMNS = [
    "row",
    "size",
    "words",
    "label",
    "key",
    "shard",
    "draw",
    "kept",
    "_range",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two Words",
    "a b c",
    "no\u00a0break\u2003space\x1c\x85 Ünï 🎷 \u0130 \u212a",
    "nul\x00byte\n\nnul\x00byte\n \n \nnul\x00byte\r\n",
    "same " * 300,
]


def generate_prose(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def documents(spark, texts, partitions: int = 3):
    """Build a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text, ...)`` tuples."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    padded = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(spark, padded, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_colliding_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))
