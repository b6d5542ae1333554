import hashlib
import random
from collections import Counter

from strata.llm.repeated_bytes import remove_repeated_bytes


def expected(texts, length):
    seen = Counter(t[a:a + length] for t in texts for a in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if seen[t[a:a + length]] > 1:
                gone[a:a + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), sum(g and not before for before, g in zip(b"\0" + gone, gone)), kept))
    return out


def test_kept_bytes_equal_the_definition(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choices("ab é\n", k=n))
    passages = [prose(rng.randint(5, 90)) for _ in range(25)]
    texts = ["".join(rng.choice([prose(rng.randint(0, 30)), rng.choice(passages)]) for _ in range(rng.randint(0, 9))) for _ in range(250)]
    texts += ["", None, "ab" * 200, "c" * 60, "d" * 40, "d" * 39, texts[3], texts[3], "xy" + texts[5] + "z"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(4)
    for length, gram in ((40, 10), (25, 12)):
        found = {r.doc_id: r for r in remove_repeated_bytes(docs, length, gram).collect()}
        truth = expected([(t or "").encode() for t in texts], length)
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for _, r in sorted(found.items())] == truth
        assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in found.values())


def test_odd_rows(spark):
    text = "".join(map(str, range(300)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text[:500]), (None, None), (6, text[::-1])], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs, with_text=False).collect()), key=str)
    assert found == [(5, len(text)), (5, len(text)), (6, 0), (None, 0), (None, 500)]
    assert remove_repeated_bytes(docs.limit(0)).collect() == []
