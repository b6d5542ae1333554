import random

from strata.operators import phrases
from strata.operators.phrases import corrected_terms, phrase_occurrences


def test_phrases_overlap_and_need_whole_terms_side_by_side(spark):
    songs = spark.createDataFrame([(1, "Oh oh,\r\noh OH!"), (2, "oh no oh"), (3, "ohoh oh"), (4, None), (5, ""), (6, "a.b\\E.c (x a.b\\e.c x")],
                                  "song_id long, lyrics string")
    wanted = [["oh", "oh"], ["oh"], ["oh", "no"], ["no", "never"], [], None, ["oh", "oh"], ["a.b\\e.c", "x"]]
    asked = spark.createDataFrame([(w,) for w in wanted], "terms array<string>")
    assert sorted(map(tuple, phrase_occurrences(songs, asked).collect())) == [
        ("a.b\\e.c x", 6, 2), ("oh", 1, 4), ("oh", 2, 2), ("oh", 3, 1), ("oh no", 2, 1), ("oh oh", 1, 3)]


def test_phrases_of_any_length_equal_reading_every_song(spark):
    """Songs of three different words, so that most short runs are in most songs; only long phrases read whole songs."""
    rng = random.Random(8)
    songs = [[rng.choice("abc") for _ in range(rng.randint(0, 60))] for _ in range(40)]
    asked = [[rng.choice("abc") for _ in range(n)] for n in range(1, 8) for _ in range(6)]
    found = phrase_occurrences(spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(songs)], "song_id long, lyrics string"),
                               spark.createDataFrame([(p,) for p in asked], "terms array<string>"))
    want = {(" ".join(p), i, n) for p in asked for i, s in enumerate(songs)
            if (n := sum(s[k:k + len(p)] == p for k in range(len(s) - len(p) + 1)))}
    assert {tuple(r) for r in found.collect()} == want


def test_short_phrases_are_answered_by_the_index(spark, monkeypatch):
    saved, written = {}, phrases.written
    monkeypatch.setattr(phrases, "written", lambda df, name: saved.setdefault(name, written(df, name)))
    found = phrase_occurrences(spark.createDataFrame([(1, "a b c a b c"), (2, "b c a b")], "song_id long, lyrics string"),
                               spark.createDataFrame([(["a", "b", "c"],)], "terms array<string>"))
    assert [tuple(r) for r in found.collect()] == [("a b c", 1, 2)]
    assert [tuple(r) for r in saved["phrase_index"].collect()] == [("a b c", 1, 2)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_with_every_term(spark):
    """Made-up terms of few letters, some longer than the part that deletions are made in."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abé😀", k=rng.randint(1, 13)))
    known = {word(): rng.randint(1, 3) for _ in range(300)}
    typed = {word() for _ in range(200)} | {"", "zzzzzz"}
    found = corrected_terms(spark.createDataFrame(list(known.items()), "token string, df long"),
                            spark.createDataFrame([(t,) for t in [*typed, "zzzzzz"]], "typed string")).collect()
    best = {t: min((distance(t, k), -n, k) for k, n in known.items()) for t in typed}
    want = {(t, k, d, -n) for t, (d, n, k) in best.items() if d <= phrases.MOST_EDITS}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
