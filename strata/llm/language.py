"""Language identification by rank-order profiles of letter n-grams.

Every language is known by its most frequent letter sequences in order of frequency.  A text's own
order is compared with each of them: each of its sequences adds how many places apart it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import slabs

SLAB_BYTES = 2 << 20
# N-grams of a profile, each of one to three characters.
PROFILE = 400
UNKNOWN = "und"


@dataclass
class LanguageProfiles:
    """``ranks[i, j]`` is the place (from 0) of n-gram ``grams[j]`` (sorted) in language ``names[i]``,
    or ``PROFILE`` where it isn't in the profile."""

    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The number of every code point among letters, from 1; 0 if it isn't one."""
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    return (np.cumsum(letter) * letter).astype(np.uint64)


def letter_grams(texts: list[bytes | None], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, n-gram, count) of the texts of every group, which are numbers under 1,024.

    Letters are in lower case.  Each word counts with one gap before and one after it, and no
    n-gram runs over a gap.  An n-gram is the numbers of its letters, 18 bits each, so different
    ones never meet.
    """
    plain = [(t or b"").decode("utf-8", "ignore").lower() for t in texts]
    letters = _letters()[np.frombuffer(" ".join(["", *plain, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    sizes = np.array([1, *(len(t) + 1 for t in plain)])
    owner = np.repeat(np.append(np.uint64(0), group.astype(np.uint64)), sizes) << np.uint64(54)
    kept = (letters > 0) | np.append(True, letters[:-1] > 0)  # of several gaps only the first
    letters, owner = letters[kept], owner[kept]
    inner, left, right = letters[1:-1], letters[:-2], letters[2:]
    word = inner > 0
    wide = np.uint64(18)
    pairs = (left << wide) | inner
    keys = np.concatenate([inner[word], pairs[word], (inner << wide)[word & (right == 0)], ((pairs << wide) | right)[word]])
    of = owner[1:-1]
    keys |= np.concatenate([of[word], of[word], of[word & (right == 0)], of[word]])
    keys.sort()
    first = np.flatnonzero(np.append(True, np.diff(keys) != 0)) if len(keys) else np.empty(0, int)
    return (keys[first] >> np.uint64(54)).astype(int), keys[first] & np.uint64((1 << 54) - 1), np.diff(np.append(first, len(keys)))


def _parts(texts: list[bytes | None]) -> Iterator[slice]:
    """Ranges of at most a thousand texts and, but for single texts, so many bytes."""
    return slabs((max(len(t or b""), SLAB_BYTES // 1000) for t in texts), SLAB_BYTES)


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """The profile of every language in ``docs`` (text, lang), from all of its texts.

    Rows without text or language are left out.  Equally frequent n-grams are ordered by code
    point.  A profile has at most ``PROFILE`` n-grams, so what the driver holds grows only with
    the number of languages.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = list(batch["text"]), []
            for part in _parts(texts):
                lang, names = pd.factorize(batch["lang"].iloc[part])
                group, grams, n = letter_grams(texts[part], lang)
                found.append(pd.DataFrame({"lang": names.to_numpy()[group], "gram": grams.view(np.int64), "n": n}))
            if found:
                yield pd.concat(found).groupby(["lang", "gram"], as_index=False).sum()

    counts = docs.where("text is not null and lang is not null").select(F.col("text").cast("binary").alias("text"), "lang") \
        .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE).toPandas()
    names = sorted(top["lang"].unique())
    grams, at = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    ranks = np.full((len(names), len(grams)), PROFILE, np.int32)
    ranks[np.searchsorted(names, list(top["lang"])) if names else [], at] = top["place"] - 1
    return LanguageProfiles(names, grams, ranks)


def _places(owner: np.ndarray, grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, place) of the ``PROFILE`` most frequent n-grams of each text; equally frequent ones share their mean place."""
    order = np.lexsort([grams, -n, owner])
    owner, grams, n = owner[order], grams[order], n[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    level = np.cumsum(np.append(0, (np.diff(owner) != 0) | (np.diff(n) != 0))) if len(owner) else np.empty(0, int)
    mean = np.bincount(level, place) / np.maximum(np.bincount(level), 1)
    top = place < PROFILE
    return owner[top], grams[top], np.minimum(mean[level], PROFILE)[top]


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang, score) for every row of ``docs`` (doc_id, text).

    ``lang`` is the language whose profile is nearest, the first by name of equally near ones, and
    ``und`` for texts that are null or have no letter, or where no language was learnt.  ``score`` is
    1 where text and profile have the same order, and 0 where they have no n-gram in common.
    Each row is judged by itself, so ids may be null or repeat.
    """
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            for part in _parts(texts):
                size = part.stop - part.start
                owner, grams, place = _places(*letter_grams(texts[part], np.arange(size)))
                used = np.bincount(owner, minlength=size)
                best, lang = np.full(size, np.inf), np.full(size, UNKNOWN, object)
                at = np.minimum(np.searchsorted(profiles.grams, grams), max(len(profiles.grams) - 1, 0))
                known = profiles.grams[at] == grams if profiles.names else None
                for name, ranks in zip(profiles.names, profiles.ranks, strict=True):
                    there = ranks[at]
                    apart = np.where(known & (there < PROFILE), np.abs(there - place), PROFILE)
                    total = np.bincount(owner, apart, size)
                    nearer = (total < best) & (used > 0)
                    best[nearer], lang[nearer] = total[nearer], name
                score = np.where(np.isfinite(best), 1 - best / np.maximum(used * PROFILE, 1), 0.0)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64").array, "lang": lang, "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInPandas(identify, "doc_id long, lang string, score double")
