"""The linear-time passes replace exactly what the stated cleaning rules replace."""

import random
import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc

from strata.functions import scoring
from strata.functions import text as tx
from strata.functions.scoring import split_texts

PIECES = ["a", "b", "ab", " ", "  ", "   ", "\n", "\t", ".", "!", "?", ",", ";", ":", "-", "--", "=", "_",
          "'", '"', "[", "]", "(", ")", "/", "\\", "$", "&", "#", "*", "http://x.y", "https://z", "www.q",
          "[l](http://u)", "[l](/r/s)", "[l](/r/s/)", "[[", "]]", "&gt", "/s", " = ", " - ", "==", "-.-", ".=."]


def _python_rules(text, rules):
    for pattern, repl in rules:
        text = re.sub(pattern, repl.replace("$1", r"\1").replace("$2", r"\2"), text)
    return text


def _stated(text):
    text = text.replace("\\n", " ").replace("\\t", " ")
    return _python_rules(_python_rules(text, tx.LINK_RULES), tx.SYMBOL_RULES)


def _samples(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))))
    # Long runs, where the plain forms backtrack.
    out += [" " * 300 + "x", "=" * 300, "-" * 300 + "a", "[" * 300 + "](http://q)", "a " + " = " * 100]
    return out


def test_fast_passes_equal_stated_rules(spark):
    texts = _samples(6000, 11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", tx.strip_symbols(tx.strip_links("body")).alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _stated(t), repr(t)


def test_long_runs_clean_in_linear_time(spark):
    import time
    # Made-up junk bodies: very long runs of spaces, symbols, hyphens and brackets.
    bodies = ["a" + " " * 200_000 + "b", "x" + "=" * 200_000, "-" * 200_000 + ".", "[" * 200_000 + "]",
              "[a](http://" * 20_000]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    start = time.perf_counter()
    rows = df.select(tx.comment_tokens("body").alias("t")).collect()
    assert time.perf_counter() - start < 30
    assert rows[0].t == ["a", "b"]


def test_batches_split_into_the_same_tokens(spark):
    # Made-up bodies: random pieces, letters with unusual lower-case forms, and very long runs.
    texts = _samples(6000, 12) + [None, "", " ", "\u0130stanbul.", "\u039f\u0394\u039f\u03a3 \u03a3\u0391\u03a3, \u00c9t\u00c9", "a\\nB\\tc",
                                  "a" + " " * 200_000 + "b", "x" + "=" * 200_000, "-" * 200_000 + ".", "[a](http://" * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, body string")
    wanted = {r.i: r.t for r in df.select("i", tx.comment_tokens("body").alias("t")).collect()}
    found = split_texts(pa.array(texts)).to_pylist()
    for i, text in enumerate(texts):
        assert found[i] == wanted[i], repr(text)[:200]
    assert split_texts(pa.array(["x y", *texts[:50]])[1:]).to_pylist() == found[:50]


def test_only_texts_with_something_to_clean_are_cleaned(monkeypatch):
    seen = []

    def replace(texts, pattern, replacement):
        seen.append((pattern, len(texts)))
        return pc.replace_substring_regex(texts, pattern, replacement)

    monkeypatch.setattr(scoring, "pc", SimpleNamespace(**{**vars(pc), "replace_substring_regex": replace}))
    bodies = ["it's plain text."] * 98 + ["see [this](https://a.test/b) now", "well - no"]
    assert scoring.split_texts(pa.array(bodies)).to_pylist()[97:] == [["it's", "plain", "text."], ["see", "this", "now"], ["well", "no"]]
    marking = [pattern for pattern, _ in scoring.MARKING]
    assert [n for pattern, n in seen if pattern in marking] == [100, 100]
    assert max(n for pattern, n in seen if pattern not in marking) <= 2
