"""Benchmark items that occur in documents, up to a few edits.

If a text holds an item with at most k edits and the item is cut into k + 1 pieces, one piece
occurs unchanged.  Pieces are therefore looked up exactly, all in one pass over a document, and
only places around a hit are compared with the item, by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import GAP, LETTERS

# Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.08
# Items are compared as four quarters first: one of them must be within a quarter of the edits.
PARTS = 4
# Pieces are no shorter than this, as shorter ones would occur in any text.  Short items get fewer edits for it.
LEAST_PIECE = 8
# Items that are searched for at once, in bytes; more take further passes.
BLOCK_BYTES = 4 << 20


def folded(text: bytes) -> tuple[str, np.ndarray]:
    """``text`` in lower case with one space for every run of ASCII signs and spaces, one character a
    byte, and where each character stands in ``text``."""
    plain = LETTERS[np.frombuffer(text, np.uint8)]
    gap = GAP[plain]
    kept = np.flatnonzero(~(gap & np.append(True, gap[:-1]))) if len(gap) else np.empty(0, int)
    return np.where(gap, np.uint8(32), plain)[kept].tobytes().decode("latin-1"), kept


def edit_distance_ends(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """(distance, end) of the best occurrence of ``pattern`` inside ``text`` within ``most`` edits, or None.

    One word-wide step per character keeps a whole column of the distance matrix as bits.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance, best = full, 0, size, None
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1, right_down << 1
        up, down = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = (distance, end)
    return best


class ItemIndex:
    """The exact pieces of a block of items, as one search automaton."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float):
        self.items, pieces = [], {}
        for item_id, text in items:
            body = folded(text)[0].strip()
            if not body:
                continue
            edits = max(min(int(len(body) * edit_share), len(body) // LEAST_PIECE - 1), 0)
            parts = min(PARTS, edits + 1)
            each, n = edits // parts, len(self.items)
            self.items.append((item_id, body, edits))
            for part in range(parts):
                a, b = part * len(body) // parts, (part + 1) * len(body) // parts
                for piece in range(each + 1):
                    begin, end = a + piece * (b - a) // (each + 1), a + (piece + 1) * (b - a) // (each + 1)
                    pieces.setdefault(body[begin:end], []).append((n, begin, a, b, each))
        self.search = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.search.add_word(piece, (len(piece), uses))
        self.search.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of the best occurrence of every item in a folded text."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, uses) in self.search.iter(text) if self.items else ():
            for n, begin, a, b, each in uses:
                item_id, body, edits = self.items[n]
                start = last + 1 - size - begin  # of the item, were there no insertions before
                if (n, start) in tried or n in best and best[n][0] == 0:
                    continue
                if each and not edit_distance_ends(body[a:b], text[max(start + a - each, 0):start + b + each], each):
                    continue
                tried.add((n, start))
                low = max(start - edits, 0)
                found = edit_distance_ends(body, text[low:start + len(body) + edits], edits)
                if found and (n not in best or found[0] < best[n][0]):
                    end = low + found[1]
                    back = edit_distance_ends(body[::-1], text[max(end - len(body) - edits, 0):end][::-1], found[0])
                    begin_at = end - back[1] if back else max(end - len(body), 0)
                    if edits or _apart(text, begin_at, end):
                        best[n] = (found[0], begin_at, end)
        return [(self.items[n][0], a, b, edits) for n, (edits, a, b) in sorted(best.items())]


def _apart(text: str, start: int, end: int) -> bool:
    """Whether no word runs on over either end."""
    return (start == 0 or text[start - 1] == " ") and (end == len(text) or text[end] == " ")


def benchmark_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for every item of ``items`` (item_id, text) in a document.

    Offsets count bytes of the document's UTF-8 text.  Case and punctuation don't matter.  At
    most ``edit_share`` of an item's characters may differ, and fewer than one in ``LEAST_PIECE``.  An
    item too short for any edit must occur as whole words.  An item that a document holds several times is given once, at its
    best place.  Null and blank texts on either side match nothing; rows that repeat are matched
    one by one, and ids may be null.

    Items are collected in blocks of bounded size, and each block is searched for in all documents.
    """
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")) \
        .where("text is not null")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .where("text is not null")
    out = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = texts.mapInPandas(_matcher([(r.item_id, bytes(r.text)) for r in rows], edit_share),
                                  "doc_id long, item_id long, start long, end long, edits int")
        out = found if out is None else out.union(found)
    return out


def _matcher(items: list[tuple[int, bytes]], edit_share: float):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(items, edit_share)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                plain, places = folded(text)
                rows += [(doc_id, item_id, places[a], places[b - 1] + 1, edits) for item_id, a, b, edits in index.find(plain)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"]) \
                .astype({"doc_id": "Int64", "item_id": "Int64"})
    return match
