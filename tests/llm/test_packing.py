import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents, packed, plan_sequences, read_vocabulary


def check(plan, counts, capacity):
    """Every piece is placed once and sequences have no gaps."""
    spans = {}
    placed = np.zeros_like(counts)
    rows = sorted(plan.rows)
    for (length, rank, first, each, offset), after in zip(rows, [*rows[1:], (0, 0, 0, 0, 0)], strict=False):
        end = after[1] if after[0] == length else counts[length]
        assert rank == placed[length]
        placed[length] = end
        for r in range(rank, end):
            spans.setdefault(first + (r - rank) // each, []).append((offset + (r - rank) % each * length, length))
    assert (placed == counts).all()
    for parts in spans.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(spans)


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_valid_and_near_the_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5 + seed * 0.3, 1, 8000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    used = check(plan_sequences(counts), counts, 2048)
    # No plan beats the total length, nor one sequence for each piece over half of its length.
    assert used <= 1.02 * max(-(-lengths.sum() // 2048), (lengths > 1024).sum()) + 2


def test_few_pieces():
    for lengths in ([], [2048], [1], [1500, 600, 500, 1448], [1025] * 5, [700] * 7 + [3] * 9):
        counts = np.bincount(lengths, minlength=2049)
        assert check(plan_sequences(counts), counts, 2048) <= len(lengths)


def test_documents_come_back_from_their_sequences(spark):
    rng = random.Random(5)
    texts = [None, "", "a<|endoftext|>b", "été   \r\n\t x'll 12ab \U0001f600", "word " * 9000, "a" * 50_000] + [
        "".join(rng.choices(["the ", "Über", "1", "\n", "ñ", " ", "'s", "​", "\x85", "漢字", "\x1c"], k=rng.randint(1, 900))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    found = pack_documents(docs, read_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            expected.append((i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found), key=key) == sorted(expected, key=key)
    spans = {}
    for r in found:
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in spans.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packed(docs.selectExpr("doc_id", "0 as piece", "1L as length").limit(0)).collect() == []
