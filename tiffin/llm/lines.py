"""Remove passages of several lines that occur earlier in the corpus.

Every two neighbouring lines are looked up, blank lines between them included.
A passage that stands earlier, however short and wherever in a text, consists of
such pairs that stand earlier, so all of its lines are found and no others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.frames import checkpointed, match_documents, packed_rows


def line_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """Each line with a word and the next such line, by their places."""
    full = [i for i, line in enumerate(lines) if line and not line.isspace()]
    return list(zip(full, full[1:], strict=False))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _fingerprints(texts: pa.Array) -> pa.Array:
    """Of each pair of lines. They are cryptographic, so that equal ones mean equal bytes."""
    out = []
    for text in texts.to_pylist():
        lines = (text or "").split("\n")
        out.append([hashlib.blake2b("\n".join(lines[a:b + 1]).encode(), digest_size=16).digest() for a, b in line_pairs(lines)])
    return pa.array(out, type=pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_removed", "long"))
def _without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), repeats.to_pylist(), strict=True):
        lines = [] if text is None else text.split("\n")
        pairs = line_pairs(lines) if found else []
        gone = {i for pair in found or [] for i in range(pairs[pair][0], pairs[pair][1] + 1)}
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text
        out.append({"text": left, "n_lines": len(lines), "n_removed": len(gone)})
    return pa.array(out, type=pa.struct({"text": pa.string(), "n_lines": pa.int64(), "n_removed": pa.int64()}))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, text, n_lines, n_removed): each row of ``docs`` as a struct, its
    text without passages that stand earlier in the corpus, and its number of
    lines before and removed.

    A passage has two lines with a word or more, and goes up to the last of them.
    Its first place is that with the smallest doc_id, then text hash, then
    position; documents without an id come first. So the first place of every
    line stays, and of equal documents the first loses only what it repeats
    itself. Rows equal in doc_id and text are one document and stay alike. A
    document may be left with an empty text; a null text stays null.
    """
    pairs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_fingerprints("text")).alias("pair", "print"))
    first = pairs.groupBy("print").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "pair")).alias("first")) \
        .where("copies > 1").select("print", "first")
    # One join deals with all places of a pair, so that a very common one can be split.
    repeats = pairs.join(checkpointed(first), "print") \
        .where(~F.struct("doc_id", "text_hash", "pair").eqNullSafe(F.col("first"))) \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("pair").alias("repeats"))
    found = match_documents(packed_rows(docs), repeats, "left")
    return found.select("doc_id", "doc", _without("doc.text", "repeats").alias("left")).select("doc_id", "doc", "left.*")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; other columns stay."""
    return remove_repeated_passages(docs).select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")
