import hashlib
import random
import re

from strata.llm.repeated_windows import remove_repeated_windows


def expected(rows, size):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    lowest = {}
    for i, words in sorted(texts.items()):
        for a in range(len(words) - size + 1):
            lowest.setdefault(tuple(words[a:a + size]), i)
    out = {}
    for i, words in texts.items():
        gone = {a + k for a in range(len(words) - size + 1) if lowest[tuple(words[a:a + size])] < i for k in range(size)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_kept_words_equal_the_definition(spark):
    rng = random.Random(8)
    words = ["a", "b", "é", "d\x1c", "E", " x"]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 20))) for _ in range(30)]
    rows = [(i, "".join(rng.choice(["\n", " ", "\t\x0b "]) + rng.choice(passages) for _ in range(rng.randint(0, 5)))) for i in range(-20, 150)]
    rows += [(900, None), (901, ""), (902, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, bucket string").repartition(4)
    for size in (4, 13):
        found = {r.doc_id: r for r in remove_repeated_windows(docs, size).collect()}
        truth = expected(rows, size)
        assert {i: (r.n_words, r.n_removed, r.kept) for i, r in found.items()} == truth
        assert all(r.kept_sha256 == hashlib.sha256(r.kept.encode()).hexdigest() for r in found.values())


def test_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (6, text + " z"), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_windows(docs, with_text=False).collect()), key=str)
    assert found == [(5, 0), (5, 0), (6, 20), (None, 0), (None, 0)]
    assert remove_repeated_windows(docs.limit(0)).collect() == []
