"""Judge text quality by weak supervision.

Simple rules vote good or bad on each document, or abstain. How often each rule
is right about good and about bad documents is estimated from their agreement
alone, by expectation-maximisation, and gives each document a probability of
being good. So a fault that two rules see weighs much, and a lone vote of a rule
that others seldom share weighs little.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import checkpointed

WINDOW_WORDS = 5
_SPACES = r"[\x20\x09-\x0D]+"


def text_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and n_words, word_chars (code points in
    words), n_symbols (of ``#*$%&|<>``), n_marks (all ASCII punctuation), n_lines (with a word), n_dup_lines (equal to
    an earlier line), n_ended (lines that end in ``.``, ``!``, ``?`` or ``:``), n_capitals (A-Z) and
    n_repeat_words (words in windows of five words found twice or more in the
    text). A null text has none of these."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    windows = F.when(F.size("words") > WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^!-/:-@\[-`{-~]+", "")).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"[.!?:][\x20\x09-\x0D]*$"))).cast("long").alias("n_ended"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"), windows.alias("windows"))
    # Only texts with a repeated window need their windows in order.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))))
    df = df.withColumn("ordered", ordered).drop("windows")

    def repeats(w: Column, i: Column) -> Column:
        beside = [F.coalesce(w["window"] == F.get("ordered", i + step)["window"], F.lit(False)) for step in (-1, 1)]
        return beside[0] | beside[1]

    twice = F.filter("ordered", repeats)
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reached"))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda w: w["at"])), start, lambda a, at: F.struct(
        (a["words"] + at + WINDOW_WORDS - F.greatest(at, a["reached"])).alias("words"), (at + WINDOW_WORDS).alias("reached")),
        lambda a: a["words"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("ordered")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of measures: 1 good, -1 bad, 0 abstains."""
    words, lines = F.col("n_words"), F.col("n_lines")
    return {
        "length": _vote(words >= 50, words < 10),
        "word_length": _vote(F.col("word_chars").between(3 * words, 9 * words), ~F.col("word_chars").between(2 * words, 14 * words)),
        "symbols": _vote(50 * F.col("n_symbols") <= words, 10 * F.col("n_symbols") > words),
        "punctuation": _vote(10 * F.col("n_marks") <= 3 * words, 5 * F.col("n_marks") > 2 * words),
        "repeated_lines": _vote(F.col("n_dup_lines") == 0, 10 * F.col("n_dup_lines") > 3 * lines),
        "repeated_words": _vote(50 * F.col("n_repeat_words") <= words, 5 * F.col("n_repeat_words") > words),
        "capitals": _vote(5 * F.col("n_capitals") <= F.col("word_chars"), 2 * F.col("n_capitals") > F.col("word_chars")),
        "sentences": _vote(2 * F.col("n_ended") >= lines, F.col("n_ended") == 0),
    }


def estimate_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """The log odds of a good document before any vote, and what each rule's vote
    of 1 or -1 adds to them, from (votes, number of documents).

    Documents that no rule calls bad start out as good. Each round counts how
    often each rule, where it votes, calls good and bad documents good, and judges
    the documents anew by that, until nothing changes.
    """
    good = [0.3 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, weights = 0.0, [{1: 0.0, -1: 0.0} for _ in patterns[0][0]] if patterns else []
    for _ in range(rounds if patterns else 0):
        of_good = sum(n * g for (_, n), g in zip(patterns, good, strict=True))
        of_bad = sum(n for _, n in patterns) - of_good
        prior = math.log((of_good + 1) / (of_bad + 1))
        for rule, weight in enumerate(weights):
            seen = {(vote, kind): 1.0 for vote in (1, -1) for kind in (0, 1)}
            for (votes, n), g in zip(patterns, good, strict=True):
                if votes[rule]:
                    seen[votes[rule], 1] += n * g
                    seen[votes[rule], 0] += n * (1 - g)
            for vote in (1, -1):
                called_bad = [seen[-1, kind] / (seen[1, kind] + seen[-1, kind]) for kind in (0, 1)]
                right = called_bad if vote < 0 else [1 - share for share in called_bad]
                weight[vote] = math.log(right[1] / right[0])
        odds = [prior + sum(w.get(v, 0.0) for v, w in zip(votes, weights, strict=True)) for votes, _ in patterns]
        before, good = good, [1 / (1 + math.exp(-max(-500.0, o))) for o in odds]
        if max(abs(a - b) for a, b in zip(before, good, strict=True)) < 1e-9:
            break
    return prior, weights


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The measures of each row with quality, its probability of being good by the
    rules' votes, and good, whether that reaches ``threshold``.

    The votes of all documents are counted by pattern; there are at most
    3 ** 8 patterns, whatever the number of documents.
    """
    measures = checkpointed(text_measures(docs))
    votes = rule_votes()
    counted = measures.select(*[v.alias(name) for name, v in votes.items()]).groupBy(*votes).count().collect()
    prior, weights = estimate_weights([(tuple(row)[:-1], row[-1]) for row in counted])
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights, strict=False):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    return measures.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("good", F.col("quality") >= threshold)
