"""Class probabilities of texts or token lists under saved n-gram classifiers.

Texts are cleaned and split for a whole batch of rows at a time, by the same rules as
``strata.functions.text.comment_tokens`` and in a fraction of its time.  The n-grams themselves
are never built: every token becomes a number, and items of two and three tokens are found by the
numbers of their parts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from strata.functions.constants import MARKS
from strata.functions.text import GAP, LINK_RULES, MARK, MARK_RULES, SYMBOL, SYMBOL_RULES

# Python workers get these functions by value and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK_TOKENS = list(MARKS)
# Passes before and after lower-casing.  The matcher used here never backtracks, so the stated rules take linear time.
LINKS, SYMBOL_RUNS, HYPHENS, MARKING = ([(pattern, replacement.replace("$", "\\")) for pattern, replacement in rules]
                                        for rules in (LINK_RULES, SYMBOL_RULES[:6], SYMBOL_RULES[6:], MARK_RULES))
# The cleaning passes, each group with what a text must hold for any of them to change it.
EDGE = f"(?:{GAP}|{MARK})"
CLEANING = ((r"https?://|www\.|\]\(/", LINKS), (f"{SYMBOL}{EDGE}|{EDGE}{SYMBOL}", SYMBOL_RUNS), ("-", HYPHENS))


def _replaced(texts: pa.Array, rules: Sequence[tuple[str, str]]) -> pa.Array:
    for pattern, replacement in rules:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def split_texts(texts: pa.Array) -> pa.ListArray:
    """The tokens of each comment body; a null body has a null list."""
    for escape in ("\\n", "\\t"):
        texts = pc.replace_substring(texts, escape, " ")
    for needed, rules in CLEANING:  # most texts have nothing to clean
        found = pc.fill_null(pc.match_substring_regex(texts, needed), False)
        if pc.any(found).as_py():
            texts = pc.replace_with_mask(texts, found, _replaced(texts.filter(found), rules))
    # These two letters have lower-case forms of two characters, or that depend on the place in the word.
    special = pc.fill_null(pc.match_substring_regex(texts, "[\u0130\u03a3]"), False)
    lower = pc.utf8_lower(texts)
    if pc.any(special).as_py():
        lower = pc.replace_with_mask(lower, special, pa.array([t.lower() for t in texts.filter(special).to_pylist()], texts.type))
    pieces = pc.split_pattern(_replaced(lower, MARKING), " ")
    flat = pieces.flatten()
    kept = pc.not_equal(flat, "")
    # How many tokens stand before each piece, and so before each text.
    before = np.append(0, np.cumsum(kept.to_numpy(zero_copy_only=False)))
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    starts = before[np.append(0, np.cumsum(sizes))]
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), flat.filter(kept), mask=texts.is_null())


def _splits(term: str, n: int) -> list[tuple[str, ...]]:
    """Every way in which ``term`` can be ``n`` tokens joined by ``_``; tokens may hold that sign too."""
    cuts = [i for i, c in enumerate(term) if c == "_"]
    ways = ([term[a + 1:b] for a, b in zip((-1, *at), (*at, len(term)))] for at in combinations(cuts, n - 1))
    return [tuple(parts) for parts in ways if all(parts) and not set(parts) & set(MARK_TOKENS)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def item_table(terms: Sequence[str], weights: np.ndarray) -> tuple:
    """What ``margins`` needs to know of the vocabulary: ``weights`` has one row for each of ``terms``."""
    items = [[(parts, k) for k, term in enumerate(terms) for parts in _splits(term, n)] for n in (1, 2, 3)]
    tokens = sorted({t for level in items for parts, _ in level for t in parts})
    number = {t: i for i, t in enumerate(tokens)}

    def by_token(level: list) -> np.ndarray:
        return np.array([[number[t] for t in parts] for parts, _ in level], np.int64)

    def weighted(size: int, places: np.ndarray, level: list) -> np.ndarray:
        out = np.zeros((size + 1, weights.shape[1]))  # the last row is for place -1
        out[places] = weights[[k for _, k in level]]
        return out

    single, double, triple = (by_token(level).reshape(-1, n) for n, level in zip((1, 2, 3), items))
    size = len(tokens)
    pairs = np.unique(np.concatenate([double[:, 0] * size + double[:, 1], triple[:, 0] * size + triple[:, 1]]))
    longer = _find(pairs, triple[:, 0] * size + triple[:, 1]) * size + triple[:, 2]
    triples = np.unique(longer)
    empty = sum((weights[k] for k, term in enumerate(terms) if term == ""), np.zeros(weights.shape[1]))
    return (pa.array(tokens, pa.string()), pairs, triples, weighted(size, single[:, 0], items[0]),
            weighted(len(pairs), _find(pairs, double[:, 0] * size + double[:, 1]), items[1]),
            weighted(len(triples), _find(triples, longer), items[2]), empty)


def margins(lists: pa.ListArray, table: tuple) -> np.ndarray:
    """The summed weights of all n-gram items of each token list; a null list has none."""
    tokens, pairs, triples, *by_level, empty = table
    flat = lists.flatten()
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), size)
    number = pc.fill_null(pc.index_in(flat, value_set=tokens), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    word = ~pc.is_in(flat, value_set=pa.array(MARK_TOKENS, flat.type)).to_numpy(zero_copy_only=False)

    out, places, run = np.zeros((len(lists), len(empty))), number, word
    for n, weights in enumerate(by_level, 1):
        if n > 1:  # runs that are one token longer
            last = slice(n - 1, None)
            run = run[:-1] & word[last] & (row[:len(run) - 1] == row[last]) if len(run) else run
            before, after = places[:len(run)], number[last]
            known = np.flatnonzero(run & (before >= 0) & (after >= 0))
            places = np.full(len(run), -1)
            places[known] = _find(pairs if n == 2 else triples, before[known] * len(tokens) + after[known])
        hit = np.flatnonzero(run & (places >= 0))
        for k in range(len(empty)):
            out[:, k] += np.bincount(row[hit], weights[places[hit], k], len(lists))
        # A level without any run counts as one empty item.
        out += np.outer(np.bincount(row[:len(run)][run], minlength=len(lists)) == 0, empty)
    out[lists.is_null().to_numpy(zero_copy_only=False)] = 0
    return out


def probabilities(table, intercepts: np.ndarray, names: Sequence[str]) -> Callable[[pa.Array], pa.Array]:
    """A function from texts or token lists to the probability of class 1 under each classifier; ``table`` is a broadcast."""
    def score(lists: pa.Array) -> pa.Array:
        if not pa.types.is_list(lists.type):
            lists = split_texts(lists)
        with np.errstate(over="ignore"):
            # Worked out from class 0, as the classifiers do, so that the smallest probabilities are equal too.
            p = 1 - 1 / (1 + np.exp(margins(lists, table.value) + intercepts))
        return pa.StructArray.from_arrays([pa.array(column) for column in p.T], names=list(names))
    return score
