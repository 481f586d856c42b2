"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta re su no pe vi da".split(),
    "bb": "sch ung ein ber keit ach pf tz ä ver".split(),
    "cc": "eau ment oi que é ier tion aux ou è".split(),
}

# Columns whose names collide with those that operators use or add.
CONFLICTING_COLUMNS = {
    name: f"own {name}"
    for name in "size score row id label count draw lot leaks ids margin block `a.b`".split()
}


def random_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate a random text of ``num_words`` words."""
    return " ".join(random_words(rng, num_words, lang))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        new_word = f"x{rng.getrandbits(30)}"
        words[i : i + 1] = rng.choice([[], [new_word], [new_word, words[i]]])
    return words


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, blank, unspaced and very long texts, a duplicate and a null id."""
    rng = random.Random(first_id)
    texts = [None, "", " \t\n", "?!", "é 中文\x00😀", "z" * 70_000, text(rng, 30_000)]
    rows = [(first_id + offset, value) for offset, value in enumerate(texts)]
    return [*rows, *[(first_id + len(rows), text(rng, 70))] * 2, (None, text(rng, 70))]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_ddl`` in at most three partitions.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    df = spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id LONG, text STRING", extra_ddl]))
    )
    conflicting_cols = (
        f"'{value}' AS {name}" for name, value in CONFLICTING_COLUMNS.items()
    )
    return df.coalesce(3).selectExpr("*", *conflicting_cols)


def split(value: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (value or "").encode().lower().split()]


def tokenize_words(value: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (value or "").lower())


def row_multiset(df: DataFrame) -> Counter:
    """Collect ``df`` as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def distances(pattern, words, anchored: bool) -> list[int]:
    """Return the last row of the Levenshtein distance matrix."""
    row = [j * anchored for j in range(len(words) + 1)]
    for i, token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (token != word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row
