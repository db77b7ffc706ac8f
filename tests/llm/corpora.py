"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key text_hash digest fingerprint keep_id kept tag key first component score spans lines
    tokens words template position piece length ids label example sequence_id _salt _bucket
""".split()


def generate_prose(seed: object, num_words: int = 120) -> str:
    """Generate lines of sentences from random pseudo-words and a few frequent stop words."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru sa ti vo ze pa é ñu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = [
        " ".join(
            generate_word() for _ in range(min(12, num_words - start))
        ).capitalize()
        + "."
        for start in range(0, num_words, 12)
    ]
    return "".join(
        s + ("\n" if n % 2 else " ") for n, s in enumerate(sentences)
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\r\n ",
    4: "One",
    5: "ONE",
    6: generate_prose("twin"),
    7: generate_prose("twin"),
    8: "﻿Éé İß 😀 李白\x00 x y\x0bz <|endoftext|> it's",
    9: generate_prose("long", 150_000),
    10: "w" * 200_000,
    -(2**63): generate_prose("lowest id"),
    2**63 - 1: generate_prose("highest id"),
}
# Null ids, a row that appears three times, and two different texts with the same id.
EDGE_CASE_ID_ROWS = [
    (None, generate_prose("no id")),
    (None, generate_prose("shared")),
    (20, generate_prose("shared")),
    *[(21, generate_prose("repeated"))] * 3,
    (22, generate_prose("first of one id")),
    (22, generate_prose("second of one id")),
]
EDGE_CASE_ROWS = [*EDGE_CASE_TEXTS.items(), *EDGE_CASE_ID_ROWS]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows.

    Extra columns cover null values, name collisions and names that need quoting.
    """
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        {**extra_columns, "lang": F.lit(None).cast("string"), "a.b c": F.lit(1)}
    )
