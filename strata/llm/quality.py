"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied later.

The ledger has the measurements of each document and one bit for each rule that it fails.
Choosing other rules, or asking what a rule costs, then needs only bit operations on the ledger
and no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import covered, find_words, hash_windows, hash_words, mix, slabs, window_starts

SLAB_BYTES = 4 << 20
REPEAT_WORDS = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A document fails if ``fails``, a condition on the measurements, holds."""

    name: str
    fails: str


# The position of a rule is its bit, so new rules are only ever added at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
# Policies never change; a new choice of rules gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "word_length"),
    "strict": tuple(rule.name for rule in RULES[:5]),
}


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or b"" for t in batch["text"]]
        for part in slabs(map(len, texts), SLAB_BYTES):
            words = find_words(texts[part])
            n, first = len(words.starts), words.first
            starts, owner = window_starts(words, REPEAT_WORDS)
            windows = hash_windows(hash_words(words), REPEAT_WORDS)[starts] + mix(owner.astype(np.uint64))
            _, at, count = np.unique(windows, return_inverse=True, return_counts=True)
            repeated = np.cumsum([0, *covered(starts[count[at] > 1], REPEAT_WORDS, n)])
            points = np.cumsum([0, *_word_points(words)])
            symbols = np.append(0, np.cumsum(SYMBOLS[words.buffer]))
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts[part]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part].array, "n_words": words.counts(),
                "word_chars": points[first[1:]] - points[first[:-1]],
                "n_symbols": symbols[words.begins[1:] - 1] - symbols[words.begins[:-1]],
                "n_lines": list(map(len, lines)), "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": repeated[first[1:]] - repeated[first[:-1]]})


def _word_points(words) -> np.ndarray:
    """Code points of each word: its bytes that do not continue a character."""
    total = np.append(0, np.cumsum((words.buffer & 0xC0) != 0x80))
    return total[words.ends] - total[words.starts]


def quality_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, measurements, failed) for every row of ``docs`` (doc_id, text).

    ``failed`` has bit i set if rule i fails.  Null and blank texts measure 0 throughout.  Each
    row is measured by itself, so ids may be null or repeat.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInPandas(_measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0).cast("long"))
    return measured.withColumn("failed", failed)


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): documents that fail each rule of ``policy``, and those that would be
    kept without it.

    The ledger is first reduced to one count for each combination of bits.
    """
    spark, mask = ledger.sparkSession, policy_mask(policy, rules)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    bits = spark.createDataFrame([(r.name, 1 << i) for i, r in enumerate(rules) if mask >> i & 1], "rule string, bit long")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return bits.join(counts, hit, "left").groupBy("rule").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"))
