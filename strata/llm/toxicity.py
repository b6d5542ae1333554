"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.near_dedup import shingle_sets
from strata.llm.stages import save
from strata.llm.words import LETTERS, Words, find_words, hash_words, slabs

SLAB_BYTES = 4 << 20
# Labelled rows that the model is fitted on, chosen by a hash of their id.
FIT_ROWS = 50_000
# Words the model keeps: at most so many, each with so high a likelihood ratio that about so many get
# there by chance, of all words in enough fitted texts to tell.
MODEL_WORDS, CHANCE_WORDS, TELLING_DOCS = 20_000, 1.0, 5
# Documents' worth of prior evidence that a word is as frequent in toxic texts as in others.
PRIOR_DOCS = 10.0
# Log-odds of any other word: a passage may run on over some forty of them per unit it has gained.
REST = -1 / 40


@dataclass
class ToxicityModel:
    """``hashes`` (sorted) have log-odds ``odds``; any other word has ``rest``.  ``density`` is the
    extreme-value parameter K, ``weights`` map (evidence, 1) to the log-odds of a toxic document."""

    hashes: np.ndarray
    odds: np.ndarray
    rest: float
    density: float
    weights: np.ndarray


def _word_log_odds(counts: pd.DataFrame, toxic_docs: float, clean_docs: float) -> pd.DataFrame:
    """Log-odds of each word with an informative Dirichlet prior (its frequency in all fitted
    texts), and the likelihood ratio against the word being as frequent in both classes."""
    toxic, clean = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    share = (toxic + clean) / (toxic_docs + clean_docs)
    t, c = toxic + PRIOR_DOCS * share, clean + PRIOR_DOCS * share
    odds = np.log(t / (toxic_docs + PRIOR_DOCS - t)) - np.log(c / (clean_docs + PRIOR_DOCS - c))
    ratio = 2 * (toxic * np.log(np.maximum(toxic, 1e-9) / (toxic_docs * share))
                 + clean * np.log(np.maximum(clean, 1e-9) / (clean_docs * share)))
    return counts.assign(odds=odds, ratio=ratio)


def least_ratio(n_words: int) -> float:
    """The likelihood ratio that ``CHANCE_WORDS`` of ``n_words`` words reach if both classes use them alike.

    The ratio then is distributed as the square of a standard normal value.
    """
    return NormalDist().inv_cdf(1 - min(CHANCE_WORDS / max(n_words, 1), 1) / 2) ** 2


def _lookup(words: Words, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that the model knows, and their log-odds."""
    hashes = hash_words(words)
    at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1) if len(model.hashes) else None
    known = np.flatnonzero(model.hashes[at] == hashes) if at is not None else np.empty(0, int)
    return known, model.odds[at[known]] if len(known) else np.empty(0)


def best_segments(places: list[int], odds: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score) of one text, left to right.

    ``places`` are the words with log-odds of their own, all others score ``rest`` (below 0).
    Each segment is remembered with the nearest one before it that starts on a lower running
    sum, so the search for it takes linear time overall.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    total, done = 0.0, 0
    for place, value in zip(places, odds, strict=True):
        total += rest * (place - done)
        before, total, done = total, total + value, place + 1
        if value <= 0:
            continue
        first, low = place, before
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            first, low = found[link][0], found[link][2]
            del found[link:]
            link = len(found) - 1
        found.append((first, done, low, total, link))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _evidence(segments: list[tuple[int, int, float]], n_words: int, density: float) -> float:
    """Minus the logarithm of the number of equal or better segments that clean words give by chance.

    A segment of score s is expected K * n * exp(-s) times among n clean words.  Segments are
    independent finds, so what each has beyond chance adds up.
    """
    by_chance = np.log(max(density * n_words, 1e-9))
    return float(sum(max(score - by_chance, 0.0) for _, _, score in segments))


def _features(batch: pd.DataFrame, model: ToxicityModel) -> Iterator[tuple[int, int, list, float]]:
    texts = list(batch["text"])
    for part in slabs((len(t or b"") for t in texts), SLAB_BYTES):
        words = find_words(texts[part], LETTERS)
        known, odds = _lookup(words, model)
        cut = np.searchsorted(known, words.first)
        for i, n in enumerate(words.counts()):
            a, b = cut[i], cut[i + 1]
            found = best_segments((known[a:b] - words.first[i]).tolist(), odds[a:b].tolist(), model.rest) if b > a else []
            yield part.start + i, int(n), found, _evidence(found, int(n), model.density)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of the id, so the model's
    cost does not grow with the corpus.  Rows without id or label are not used.  Without any
    labelled toxic document, every text scores low.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    texts = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                 .join(F.broadcast(chosen), "doc_id"), "labelled")  # fit_rows rows of two numbers
    # Near copies of one text would pass their words off as evidence; together they count once.
    keys = texts.mapInPandas(_text_keys, "doc_id long, key long").toPandas()
    keys["weight"] = 1 / keys.groupby("key")["key"].transform("size")
    weights = keys.groupby("doc_id")["weight"].max()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, weight, every = batch["toxic"].to_numpy(), weights.loc[batch["doc_id"]].to_numpy(), list(batch["text"])
            for part in slabs((len(t or b"") for t in every), SLAB_BYTES):
                words = find_words(every[part], LETTERS)
                pairs = np.unique(np.column_stack([hash_words(words), words.owner().astype(np.uint64)]), axis=0)
                hashes, at = np.unique(pairs[:, 0], return_inverse=True)
                owner, t, w = pairs[:, 1].astype(int), toxic[part], weight[part]
                # Word 0 counts the documents.
                yield pd.DataFrame({"word": np.append(hashes.view(np.int64), 0),
                                    "toxic": np.append(np.bincount(at, (t * w)[owner], len(hashes)), (t * w).sum()),
                                    "clean": np.append(np.bincount(at, ((1 - t) * w)[owner], len(hashes)), ((1 - t) * w).sum())})

    counts = save(texts.mapInPandas(count, "word long, toxic double, clean double").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    total = counts.where("word = 0").first()
    if not total or not total.toxic or not total.clean:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), REST, 0.0, np.array([1.0, -3.0]))

    telling = counts.where(f"word <> 0 and toxic + clean >= {TELLING_DOCS}")
    least = least_ratio(telling.count())

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = _word_log_odds(batch, total.toxic, total.clean)
            yield scored.loc[scored["ratio"] >= least, ["word", "odds", "ratio"]]

    kept = telling.mapInPandas(rate, "word long, odds double, ratio double") \
        .orderBy(F.desc("ratio"), "word").limit(MODEL_WORDS).toPandas()
    hashes = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], kept["odds"].to_numpy(float)[order], REST, 0.0, np.array([1.0, -3.0]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            yield pd.DataFrame([(int(toxic[i]), n, [s for _, _, s in found]) for i, n, found, _ in _features(batch, model)],
                               columns=["toxic", "n_words", "scores"])

    fitted = texts.mapInPandas(measure, "toxic int, n_words long, scores array<double>").toPandas()
    clean = fitted[fitted["toxic"] == 0]
    # The expected number of chance segments above s is K n exp(-s); one pseudo-segment keeps K above 0.
    above = sum(len(s) for s in clean["scores"]) + 1
    model.density = above / max(clean["n_words"].sum(), 1)
    evidence = np.array([_evidence([(0, 0, s) for s in row.scores], row.n_words, model.density)
                         for row in fitted.itertuples()])
    model.weights = _logistic(np.column_stack([np.log1p(evidence), np.ones(len(evidence))]), fitted["toxic"].to_numpy())
    return model


def _text_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lowest five-word hash of each text, which near copies mostly share."""
    for batch in batches:
        for part in slabs(batch["text"].map(lambda t: len(t or b"")), SLAB_BYTES):
            values, first = shingle_sets(list(batch["text"].iloc[part]))
            ids = batch["doc_id"].iloc[part]
            lowest = [values[a] if b > a else i for i, a, b in zip(range(len(first)), first[:-1], first[1:], strict=False)]
            yield pd.DataFrame({"doc_id": ids.array, "key": np.array(lowest, np.uint64).view(np.int64)})


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty on the slope."""
    w, hold = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages array<struct<first_word, end_word, log_odds>>) for every row of ``docs``.

    ``score`` is between 0 and 1; 0.5 or more means that the text is likelier toxic than not.
    Passages are those with more evidence than chance would give in a text of that length.
    Words are letters and digits, A-Z in lower case.  Null and empty texts get the score of a
    text without any toxic word.  Each row is scored by itself, so ids may be null or repeat.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(_features(batch, model))
            evidence = np.log1p([e for _, _, _, e in rows])
            x = model.weights[0] * evidence + model.weights[1]
            passages = [[(a, b, s) for a, b, s in found if s > np.log(max(model.density * n, 1e-9))] for _, n, found, _ in rows]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": 1 / (1 + np.exp(-np.clip(x, -30, 30))),
                                "passages": passages})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        score, "doc_id long, score double, passages array<struct<first_word long, end_word long, log_odds double>>")
