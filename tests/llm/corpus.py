"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É😀\u00a0x\x00y \x1c İß\r\n\r\n",
    "x" * 70_000,
    "la " * 30_000,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept key value row word bits computed lines gone listed label count document place root node host rule "
    "verdict length offset pieces rank removed_lines n_words language a.b"
).split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ta ri vo del un é"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[index : index + num_deleted] = generate_words(rng, num_inserted)
    return words


def documents(spark, rows, num_partitions: int = 2) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS`` to test for name collisions."""
    return df.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])
