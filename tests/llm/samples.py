"""Synthetic text generators and edge-case documents."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Document
from tests.support import create_df

SYLLABLES = {
    "en": "th er an ing ou re st wh ly ed",
    "de": "sch ung ein keit ü ä ber ach pf tz",
    "ru": "ст но то на ен ов ни ра во ко",
}
# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMNS = (
    "count doc end key kept n_bytes n_hit n_tokens n_words row_key score secrets spans start terms "
    "token_ids value x a.b"
).split()


def generate_text(seed: int, n_words: int = 80, language: str = "en") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(5)}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(4)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (None, generate_text(6)),
    (None, None),
    (-(2**63), "One"),
    (2**63 - 1, f"﻿😀 İΣ é\x00\x1c\x85\xa0  漢字 {generate_text(7)}"),
    (8, f"{generate_text(8, 30_000)} {generate_text(4)}"),
    (9, "a" * 3_000),
    (10, "ab " * 2_000 + "a" * 2_000),
]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a DataFrame of up to three partitions with null metadata and colliding column names."""
    docs = create_df(spark, "doc_id long, text string", *rows).coalesce(3)
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    with_metadata = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    return with_metadata.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
