import bz2
import json
import os

from strata.session import fresh_path
from strata.sources.ingest import COMMENT_SCHEMA, LABEL_SCHEMA, ingest_csv, ingest_json

# Made-up raw comment lines, including broken ones.
LINES = [
    {"id": "a1", "body": "line one\nline two \\n with a backslash pair 😀", "score": 3, "created_utc": 1, "extra": 1},
    {"id": "a2", "body": None, "score": None},
    {"id": "a1", "body": "line one\nline two \\n with a backslash pair 😀", "score": 3, "created_utc": 1, "extra": 1},
    {"id": "a3"},
]
WRONG_TYPE = '{"id": "b1", "score": "not a number", "body": "kept"}'
BROKEN = ["this is not json", "[1, 2]", "[]", '[{"id": "a"}, {"id": "b"}]', "5", '{"id": "b2", "body": ']


def _write(folder, name, lines, compress):
    os.makedirs(folder, exist_ok=True)
    text = "\n".join(lines) + "\n"
    if compress:
        with bz2.open(os.path.join(folder, name + ".json.bz2"), "wt", encoding="utf-8") as fh:
            fh.write(text)
    else:
        with open(os.path.join(folder, name + ".json"), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_json_lines_plain_and_bzip2(spark):
    for compress in (False, True):
        raw = fresh_path(spark, "raw-json")
        _write(raw, "part", [json.dumps(x) for x in LINES] + [WRONG_TYPE, ""] + BROKEN, compress)
        root = fresh_path(spark, "ingest")
        got = ingest_json(spark, raw, COMMENT_SCHEMA, root, "c")
        rows = sorted((r.id, r.body, r.score, r.created_utc) for r in got.rows.collect())
        want = sorted((x.get("id"), x.get("body"), x.get("score"), x.get("created_utc"))
                      for x in [*LINES, {"id": "b1", "body": "kept"}])
        assert rows == want and not got.reused
        assert got.rows.schema == COMMENT_SCHEMA
        assert sorted(r.text for r in got.quarantine.collect()) == sorted(BROKEN)
        again = ingest_json(spark, raw, COMMENT_SCHEMA, root, "c")
        assert again.reused and again.rows.count() == len(LINES) + 1


def test_label_csv_by_header_with_quarantine(spark):
    raw = fresh_path(spark, "raw-csv")
    os.makedirs(raw)
    with open(os.path.join(raw, "labels.csv"), "w", encoding="utf-8") as fh:
        fh.write('"labeldjt","Input_id","labeldem","labelgop"\n')
        fh.write('1,"x1",0,-1\n,"x2",1,1\n-99,"x3",0,0\nabc,"x4",0,0\n1,"x1",0,-1\n')
    got = ingest_csv(spark, raw, LABEL_SCHEMA, fresh_path(spark, "ingest"), "labels")
    rows = sorted(tuple(r) for r in got.rows.collect())
    assert rows == [("x1", 0, -1, 1), ("x1", 0, -1, 1), ("x2", 1, 1, None), ("x3", 0, 0, -99)]
    assert got.quarantine.count() == 1
