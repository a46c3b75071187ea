"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stagedoor.llm.corpus import WORD_PATTERN

Document = tuple[int | None, str | None]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi né ru sa ti vü zo the Ng".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Generate exact and near duplicates, a shared passage, periodic and very long texts, and null or duplicate IDs."""
    rng = random.Random(seed)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 30)
    texts = [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
        *[original] * 5,
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(40)),
        *(
            f"{generate_text(rng, rng.randint(0, 15))} {passage} {generate_text(rng, rng.randint(0, 15))}"
            for _ in range(120)
        ),
        original.replace(" ", " \t\r\n", 40),
        original.upper(),
        f"{passage}\n{passage}",
        *["", " \n ", None, "one", "two words", "no break here \x00 \U0001f3b8"] * 2,
        *("la " * count for count in (12, 13, 14, 400)),
        *("x" * count for count in (49, 50, 51, 5000)),
        " ".join(rng.choices("ab", k=600)),
        " ".join(rng.choices("ab", k=600)),
        f"{generate_text(rng, 45_000)} {passage} {generate_text(rng, 50)}",
    ]
    rng.shuffle(texts)
    rows: list[Document] = [(7 * index - 50, text) for index, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    return [
        *rows,
        rows[3],
        (-900, duplicate_text),
        (-900, duplicate_text),
        (-900, passage),
        (None, original),
        *[(None, null_id_text)] * 2,
    ]
