import random

import pytest

import corpus_pipeline


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """Invented texts of 200 words; each changed word changes five of the 196 shingles."""
    def text(changed):
        return " ".join(f"new{i}" if i % 40 == 20 and i // 40 < changed else f"word{i}" for i in range(200))

    rows = [(1, text(0)), (2, text(4)), (3, text(5).replace("word", "other"))]  # 1 and 2 share 176 of 216 shingles
    rows += [(4, text(5).replace("word", "third")), (5, text(0).replace("word", "third"))]  # 171 of 221
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4, 5]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented prose and insults; the credentials are made up for the test."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 6))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = {i: prose(rng.randint(60, 200)) for i in range(400)}
    for i in range(0, 400, 5):
        texts[i] += " blorg snarfle you grubwit blorg " + prose(20)
    question = prose(25)
    texts |= {500: prose(40) + " " + question.title() + ". " + prose(40), 501: texts[1], 502: None, 503: "", 504: "password = hunter2hunter2 " + prose(60)}
    rows = [(i, t, 1, "x", 2.0) for i, t in texts.items()] + [(3, texts[3], 1, "x", 2.0), (None, "no id", 1, "x", None), (None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    save("documents", rows, "doc_id long, text string, n_chars int, rejected_id string, score double")
    save("labels", [(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    save("benchmark", [(1, question), (2, None), (3, "")], "item_id long, text string")
    return path


def test_every_stage_drops_what_it_is_for_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(-1 if r.doc_id is None else r.doc_id for r in df.collect())
    clean = [-1, -1, *(i for i in [*range(400), 3, *range(500, 505)] if i >= 400 or i % 5)]
    assert ids(corpus_pipeline.drop_toxic(spark, docs, folder)) == sorted(clean)
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == sorted([-1, -1, *range(400), 500, 502, 503, 504])
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == sorted([-1, -1, *range(400), 3, 501, 502, 503, 504])
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.count() == docs.count() and masked.where("contains(text, 'hunter2')").count() == 0
    assert all(f(spark, docs, folder).columns == docs.columns for _, f in corpus_pipeline.STAGES[:4])
    empty = docs.limit(0)
    assert all(f(spark, empty, folder).count() == 0 for _, f in corpus_pipeline.STAGES)


def test_the_whole_run_packs_what_every_stage_keeps(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {i for i in range(400) if i % 5} | {502, 503, 504, None}
    assert {r.doc_id for r in packed} == kept
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == len(kept) + 1  # two rows have no id
