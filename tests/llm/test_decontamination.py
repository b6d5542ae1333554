import random

from strata.llm.decontamination import benchmark_leaks, edit_distance_ends


def plain_distance(pattern, text):
    """Least edits between ``pattern`` and any part of ``text``, from the full matrix."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_matrix():
    rng = random.Random(1)
    for _ in range(800):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(2))
        found = edit_distance_ends(pattern, text, 3)
        least = plain_distance(pattern, text)
        assert (found[0] if found else None) == (least if least <= 3 else None)


def test_edited_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.randint(15, 60))) for i in range(40)] + [(90, "tiny item"), (91, None), (92, " .,"), (None, prose(30))]
    docs, expected = [], {}
    for i in range(400):
        text = prose(rng.randint(0, 150))
        if i % 4 == 0:
            item_id, item = rng.choice(items[:40])
            letters = list(item)
            edits = rng.randint(0, int(len(item.encode()) * 0.08) // 2)  # a changed é counts twice
            for at in rng.sample(range(len(letters)), edits):
                letters[at] = rng.choice(["", "x", letters[at] + "y"])
            text = f"{text}\n{''.join(letters).upper().replace('É', 'é')}! {prose(30)}"
            expected[i] = item_id
        docs.append((i, text, 5))
    docs += [(1000, "a tiny, ITEM.", 5), (1001, "a tiny items", 5), (1002, None, 5), (1003, "", 5), (None, items[-1][1], 5), (1004, items[0][1], 5), (1004, items[0][1], 5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    found = benchmark_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*expected.items(), (1000, 90), (None, None), (1004, 0)}
    assert sum(r.doc_id == 1004 for r in found) == 2
    tiny = next(r for r in found if r.doc_id == 1000)
    assert (tiny.start, tiny.end, tiny.edits) == (2, 12, 0)
    assert benchmark_leaks(frame, frame.selectExpr("doc_id as item_id", "text").limit(0)).collect() == []


def test_short_items_may_differ_too(spark):
    """Made-up questions of 16 to 60 letters, each with one letter changed."""
    items = [(i, ("which colour has the sky over a quiet harbour at six o clock")[:n].strip()) for i, n in enumerate((16, 24, 40, 60))]
    docs = [(i, "Some text before. " + t[:9] + "#x" + t[10:] + ", and more after it") for i, t in items]
    docs = [(i, t.replace("#", "")) for i, t in docs] + [(9, "which colours are in the sky")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[2:], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(2, 2), (3, 3)}
    short = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[:1], "item_id long, text string"))
    assert {r.doc_id for r in short.collect()} == {0, 1, 2, 3}
