"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    " Two\nwords ",
    "Élan ÉLAN élan no\xa0break   \U0001f600\x00 漢字",
    "a b c a b c a b c\na b c\n\n \na b c\n \na b c\r",
    "x" * 3_000,
    "<|endoftext|> it's  <|endoftext|>  \n\n  # $ % & | * 12 345",
]

# Names that operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row found rank size draw slice count start end tags spans text_hash votes path matches gaps c f".split(),
    *"KEPT Score Shard slot taken epoch n_words secrets kept_text component_id offset a.b".split(),
)


def make_corpus_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_input_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that each conflicting column appears once and that only the `replaced` columns changed value."""
    first_row = {name.lower(): value for name, value in result.first().asDict().items()}
    assert len(first_row) == len(result.columns)
    assert {
        name.lower()
        for name in CONFLICTING_COLUMN_NAMES
        if first_row[name.lower()] != "own"
    } == set(replaced)


def generate_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_prose(rng: Random, num_words: int = 120) -> str:
    """Generate random text with one sentence per line, in which every third word is a stop word."""
    tokens = generate_words(rng, num_words)
    tokens[1::3] = rng.choices(("the", "of", "and", "in"), k=len(tokens[1::3]))
    return "\n".join(
        " ".join(tokens[start : start + 15]).capitalize() + "."
        for start in range(0, num_words, 15)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for word in generate_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(component_ids[endpoint] for endpoint in edge)
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids
