"""Documents whose other columns may have any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_text(documents: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """``documents`` with ``text`` in place of theirs, which may use columns of ``found`` for the same ``doc_id``."""
    own = {"doc_id": F.col("doc_id"), "text": text.alias("text")}
    return documents.join(found, "doc_id", "left").select([own.get(c, documents[c]) for c in documents.columns])
