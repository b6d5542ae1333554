import os

import pytest

from strata.session import fresh_path
from strata.sources.sinks import read_csv_report, write_csv_report


def test_csv_report_round_trip(spark):
    rows = [("b, with comma", 0.1 + 0.2, None), ('a "quoted"', 1e-17, 2.0), ("c", 1 / 3, -0.0)]
    df = spark.createDataFrame(rows, "state string, pos_percent double, neg_percent double")
    path = fresh_path(spark, "sink-test")
    write_csv_report(df, path, ["state"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "state,pos_percent,neg_percent"
    back = read_csv_report(spark, path, "state string, pos_percent double, neg_percent double").collect()
    assert [r.state for r in back] == sorted(r[0] for r in rows)
    assert {tuple(r) for r in back} == set(rows)
    with pytest.raises(Exception):
        write_csv_report(df, path, ["state"])
    write_csv_report(df.limit(1), path, ["state"], overwrite=True)
    assert read_csv_report(spark, path, df.schema).count() == 1
