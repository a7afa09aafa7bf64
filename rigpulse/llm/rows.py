"""Identity of a document row, for joining decisions back to texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the id and the text (NULL as empty), under fixed names, so that other columns can't clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``, a hash of the text.

    ``(doc_id, text_key)`` names a document: exact repeats of a row share it and get the same decision, while
    different texts under one repeated id stay apart.
    """
    return docs.withColumn("text_key", F.xxhash64("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``(doc_id, text_key)`` that also matches NULL ids."""
    return left.doc_id.eqNullSafe(right.doc_id) & (left.text_key == right.text_key)
