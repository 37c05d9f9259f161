"""File formats: CSV round trips, delimited scans, Parquet conversion, saved documents."""

import json
import os

import pytest

from tidemark.sources import files


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with quotes, separators, line breaks and outer spaces.
    rows = [
        (1, 'say "hi"', "a,b", 1.5),
        (2, "two\nlines", "  padded  ", None),
        (3, None, "|pipe|", -0.25),
        (4, "", "back\\slash", 0.0),
    ]
    schema = "id int, a string, b string, x double"
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "out")
    files.write_csv_table(df, folder)
    back = sorted(files.read_csv_table(spark, folder, schema).collect())
    # An empty string reads back as NULL: CSV cannot tell the two apart.
    want = [r if r[0] != 4 else (4, None, "back\\slash", 0.0) for r in rows]
    assert [tuple(r) for r in back] == want


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_delimited_detects_types(spark, scratch):
    # Made-up industry rows.
    path = os.path.join(scratch, "codes.txt")
    _write_text(path, 'code|name|big|rate\n11|"Farming | fishing"|9000000000|1.5\n21|Mining||2\n')
    df = files.scan_delimited(spark, path, "txt")
    types = dict(df.dtypes)
    assert types == {"code": "bigint", "name": "string", "big": "bigint", "rate": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [
        (11, "Farming | fishing", 9000000000, 1.5), (21, "Mining", None, 2.0)
    ]


def test_unknown_file_type_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        files.scan_delimited(spark, scratch, "xlsx")


def test_convert_to_parquet_uses_zstd(spark, scratch):
    src = os.path.join(scratch, "codes.csv")
    _write_text(src, "SIC Code,NAICS Code,Title\n100,111110,Soybean Farming\n200,112111,Beef Cattle\n")
    target = os.path.join(scratch, "codes.parquet")
    df = files.convert_to_parquet(spark, src, target)
    assert df.columns == ["SIC Code", "NAICS Code", "Title"]
    assert sorted(tuple(r) for r in df.collect()) == [(100, 111110, "Soybean Farming"), (200, 112111, "Beef Cattle")]
    parts = [n for n in os.listdir(target) if n.endswith(".parquet")]
    assert parts and all(".zstd." in n for n in parts)
    with pytest.raises(Exception):
        files.convert_to_parquet(spark, src, target)


def test_scan_statement_documents(spark, scratch):
    # Made-up statement documents, pretty-printed as saved.
    docs = {
        7: {"symbol": "AAA", "quarterlyReports": [{"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD"}]},
        9: {"symbol": "BBB", "quarterlyReports": []},
        12: {"symbol": "CCC"},
    }
    for doc_id, doc in docs.items():
        _write_text(os.path.join(scratch, f"{doc_id}.json"), json.dumps(doc, indent=2))
    rows = {r.doc_id: r for r in files.scan_statement_documents(spark, scratch).collect()}
    assert sorted(rows) == [7, 9, 12]
    assert rows[7].symbol == "AAA"
    assert rows[7].quarterlyReports[0].fiscalDateEnding == "2024-03-31"
    assert rows[9].quarterlyReports == []
    assert rows[12].quarterlyReports is None
