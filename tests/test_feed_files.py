"""Raw CSV files held as rows: tokenising, logs, alignment by header name, drift unions, typing."""

import datetime as dt

from desklake.operators.contracts import Contract, Field
from desklake.sources import feed_files as ff

MOD = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc)

# Made-up feed files for the test: reordered, missing and extra columns, quoted commas, doubled
# quotes and line breaks, CRLF endings, a Windows-1252 euro sign, a short record, an empty file
# and a binary one.
FILES = [
    ("/in/feed/a.csv", b'A,B,C\r\n1,"x, y",3\r\n4,"say ""hi""","multi\nline"\r\n5,6\r\n7,8,9\r\n'),
    ("/in/feed/b.csv", b"C,A,Extra\n30,10,e1\n\x80 cost,20,e2\n"),
    ("/in/feed/empty.csv", b""),
    ("/in/feed/bin.csv", b"\x00\x01PK binary"),
    ("/in/other/c.csv", b"A\n99\n"),
]


def _files(spark):
    return spark.createDataFrame([(p, len(c), MOD, bytearray(c)) for p, c in FILES],
                                 "path string, size bigint, modified timestamp, content binary")


def test_lineage_and_logs(spark):
    records = ff.tokenize(ff.in_folder(_files(spark), "feed"))
    lineage = {(r.path.split("/")[-1], r.record_number): r.row_type for r in ff.lineage(records).collect()}
    assert lineage[("a.csv", 1)] == "header" and lineage[("a.csv", 3)] == "data"
    assert lineage[("a.csv", 4)] == "error" and lineage[("a.csv", 5)] == "data"
    assert lineage[("empty.csv", None)] == "error" and lineage[("bin.csv", None)] == "error"
    errors = sorted((r.path.split("/")[-1], r.record_number) for r in ff.error_log(records).collect())
    assert errors == [("a.csv", 3), ("bin.csv", None), ("empty.csv", None)]
    headers = {r.path.split("/")[-1]: r.header for r in ff.header_log(records).collect()}
    assert headers == {"a.csv": ["A", "B", "C"], "b.csv": ["C", "A", "Extra"], "empty.csv": None, "bin.csv": None}


def test_align_by_header_name(spark):
    records = ff.tokenize(ff.in_folder(_files(spark), "feed"))
    rows = {(r.path.split("/")[-1], r.record_number): (r.A, r.B, r.C) for r in ff.align(records, ["A", "B", "C"]).collect()}
    assert rows == {("a.csv", 1): ("1", "x, y", "3"), ("a.csv", 2): ("4", 'say "hi"', "multi\nline"),
                    ("a.csv", 4): ("7", "8", "9"), ("b.csv", 1): ("10", "", "30"), ("b.csv", 2): ("20", "", "€ cost")}


def test_drift_union_keeps_every_column(spark):
    records = ff.tokenize(ff.in_folder(_files(spark), "feed"))
    union = ff.drift_union(records)
    assert union.columns == ["path", "record_number", "A", "B", "C", "Extra"]
    rows = {(r.path.split("/")[-1], r.record_number): (r.B, r.Extra) for r in union.collect()}
    assert rows[("a.csv", 1)] == ("x, y", None) and rows[("b.csv", 1)] == (None, "e1")


def test_infer_union_reconciles_types(spark):
    files = spark.createDataFrame([
        ("/f/1.csv", 1, MOD, bytearray(b"n,d,s\n1,2023-01-02,a\n2,2023-01-03,b\n")),
        ("/f/2.csv", 1, MOD, bytearray(b"n,d,s\n2.5,2023-01-04 10:00:00,3\n,,\n")),
    ], "path string, size bigint, modified timestamp, content binary")
    out = ff.infer_union(ff.tokenize(files))
    types = dict(out.dtypes)
    assert types["n"] == "double" and types["d"] == "timestamp" and types["s"] == "string"
    assert sorted(r.n for r in out.collect() if r.n is not None) == [1.0, 2.0, 2.5]


def test_type_aligned(spark):
    c = Contract((Field("A", "int"), Field("C")))
    records = ff.tokenize(ff.in_folder(_files(spark), "feed"))
    typed = ff.type_aligned(ff.align(records, ["A", "C"]), c)
    assert typed.columns == ["a", "c"] and sorted(r.a for r in typed.collect()) == [1, 4, 7, 10, 20]


# The CSV texts below are made up for these tests.

def test_long_fields_and_lone_carriage_returns_stay_in_their_value():
    long = "x" * 200_000
    text = f"a,b\r\n1,{long}\r\n2,one\rtwo\n3,end\n"
    assert ff.parse_records(text.encode()) == [["a", "b"], ["1", long], ["2", "one\rtwo"], ["3", "end"]]


def test_types_are_reconciled_within_a_file(spark):
    content = b"mixed,id,n\n12,12345678901234567890,1\n2023-01-02,5,2.5\n"
    files = spark.createDataFrame([("/f/a.csv", len(content), None, bytearray(content))],
                                  "path string, size long, modified timestamp, content binary")
    rows = ff.infer_union(ff.tokenize(files)).orderBy("record_number").collect()
    assert [(r.mixed, r.id, r.n) for r in rows] == [("12", "12345678901234567890", 1.0), ("2023-01-02", "5", 2.5)]


def test_impossible_times_stay_text(spark):
    content = b"t\n2023-02-30 10:00:00\n2023-02-27 10:00:00\n"
    files = spark.createDataFrame([("/f/a.csv", len(content), None, bytearray(content))],
                                  "path string, size long, modified timestamp, content binary")
    out = ff.infer_union(ff.tokenize(files))
    assert dict(out.dtypes)["t"] == "string" and {r.t for r in out.collect()} == {"2023-02-30 10:00:00", "2023-02-27 10:00:00"}
