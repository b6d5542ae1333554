import random
import re

from pyspark.sql import functions as F

from strata.llm.quality import POLICIES, RULES, ablations, passes, quality_ledger


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_ledger_and_ablations(spark):
    rng = random.Random(6)
    parts = ["a", "b", "é€", " ", "c#", "|", "<p>", "\n", "\n", "\t", "\x0b", " ", "long" * 9]
    texts = [None, "", "\n\n", "x", "word " * 60] + [" ".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1), (4, texts[4], 1)]
    ledger = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed int")).cache()
    found = ledger.collect()
    assert len(found) == len(rows)
    assert all(tuple(r)[1:7] == expected(texts[r.doc_id] if r.doc_id is not None else "a b") for r in found)
    for policy, names in POLICIES.items():
        clauses = {r.name: f"({r.fails})" for r in RULES if r.name in names}
        assert ledger.where(passes(policy)).count() == ledger.where(f"not ({' or '.join(clauses.values())})").count()
        for row in ablations(ledger, policy).collect():
            others = [c for n, c in clauses.items() if n != row.rule]
            assert row.n_failed == ledger.where(clauses[row.rule]).count()
            assert row.n_only == ledger.where(clauses[row.rule]).where(f"not ({' or '.join(others)})").count()
    assert quality_ledger(ledger.select("doc_id", F.lit("x").alias("text")).limit(0)).collect() == []
