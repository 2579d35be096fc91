"""Small helpers shared by the corpus operators.

Documents are named by (doc_id, text_hash), which tells them apart even where
ids are missing or repeated. Rows equal in both are copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder, where it
    outlives the loss of any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def packed_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, doc): each whole row as one struct, so that no column
    of the caller's can clash with those an operator adds."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))


def match_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (doc_id, text_hash), missing ids included; keeps the left pair."""
    right = right.withColumnsRenamed({"doc_id": "right_doc_id", "text_hash": "right_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("right_doc_id")) & (F.col("text_hash") == F.col("right_text_hash"))
    return left.join(right, same, how).drop("right_doc_id", "right_text_hash")
