"""Document keys for identifying corpus rows and joining results back to them.

A corpus is any DataFrame with an integer ``doc_id`` and a ``text`` column. Ids should be unique, but this is not
required: each row is keyed by its id and a hash of its text, and null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("owner", "variant")
DOC_KEY_SCHEMA = "owner long, variant long"

_NULL_ID_SENTINEL = 2**63 - 1


def doc_key_columns() -> list[Column]:
    doc_id, text = F.col("doc_id"), F.col("text")
    non_null_id = F.coalesce(doc_id.cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [
        non_null_id.alias("owner"),
        F.xxhash64(text.cast("string"), doc_id.isNull()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOC_KEY` columns, ``doc_id`` and ``text``."""
    return docs.select(
        *doc_key_columns(), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join ``results`` to ``docs`` on the document key. Its non-key columns replace any with the same name.

    If ``once`` is set, ``docs`` is deduplicated on the key first.
    """
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    keyed_docs = docs.drop(*result_cols).select(
        *doc_key_columns(), F.struct("*").alias("whole_row")
    )
    joined = (keyed_docs.dropDuplicates(list(DOC_KEY)) if once else keyed_docs).join(
        results, list(DOC_KEY), how
    )
    return joined.select("whole_row.*", *result_cols)
