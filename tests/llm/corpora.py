"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sinks.scratch import stage

SYLLABLES = "an ber co di el fa go hu is ja ké lo mu ño or pa qui ré sa tu".split()

# Column names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """owner variant whole_row marks runs spans node component serial size origin lot shard position repeat
    score secrets masked prints fingerprint n_tokens n_words label item_id start count""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(count)
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, staged across several files."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return stage(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls, blanks, unusual characters, very long text, duplicate rows and a duplicate ID."""
    rng = Random(0)
    duplicate_text, other_text, null_id_text = (
        " ".join(random_words(rng, 70)) for _ in range(3)
    )
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "no\u00a0break\u2003em \x00 nul \x1c\x85 😀 İstanbul ǅ e\u0301 字 " * 9),
        (9005, " ".join(random_words(rng, long_text_words))),
        (9006, "x" * 300_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, other_text),
        (None, null_id_text),
        (None, None),
        (2**62, f"  {null_id_text}\n"),
    ]
