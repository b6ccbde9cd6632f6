"""Golden cases for the text formats: observation lines, LibSVM lines,
scoring requests, log lines and command-line arguments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordinal_forest.operators.eventlog import format_log_events
from ordinal_forest.operators.jobargs import resolve_args
from ordinal_forest.operators.libsvm import dense_features, parse_libsvm
from ordinal_forest.operators.observations import encode_libsvm, parse_observations
from ordinal_forest.operators.requests import parse_request_data
from ordinal_forest.functions import band_score

# (line, banded LibSVM text, direct LibSVM text); None marks a failing line
CONVERT_CASES = [
    ("1.5;2;20", "1 1:1.5 2:2", "20 1:1.5 2:2"),
    ("1.5;2;21", "2 1:1.5 2:2", "21 1:1.5 2:2"),
    ("0;0;40", "2 1:0 2:0", "40 1:0 2:0"),
    ("0;0;41", "3 1:0 2:0", "41 1:0 2:0"),
    ("7;8;60", "3 1:7 2:8", "60 1:7 2:8"),
    ("7;8;61", "4 1:7 2:8", "61 1:7 2:8"),
    ("7;8;80", "4 1:7 2:8", "80 1:7 2:8"),
    ("7;8;81", "5 1:7 2:8", "81 1:7 2:8"),
    ("7;8;-3", "1 1:7 2:8", "-3 1:7 2:8"),
    ("7;8;115", "5 1:7 2:8", "115 1:7 2:8"),
    ("1.50;1e3;+007", "1 1:1.50 2:1e3", "7 1:1.50 2:1e3"),
    ("1;2;30;;", "2 1:1 2:2", "30 1:1 2:2"),
    ("1;2;", "1 1:1", "2 1:1"),
    ("42", "3", "42"),
    ("1;;30", "2 1:1 2:", "30 1:1 2:"),
    ("1,5;abc;30", "2 1:1,5 2:abc", "30 1:1,5 2:abc"),
    ("1;2;20.0", None, None),
    ("1;2; 20", None, None),
    ("a;b;score", None, None),
    ("1;2;2147483648", None, None),
    ("1;2;-2147483649", None, None),
    ("1;2;20\r", None, None),
    ("1;2;20\n", None, None),
    ("1;2;٢٠", None, None),
    ("", None, None),
    (";;;", None, None),
]


def test_observation_conversion_golden(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(CONVERT_CASES)]
    df = parse_observations(spark.createDataFrame(rows, "line_id long, value string"))
    out = df.select(
        "line_id", "status",
        F.when(F.col("status") == "ok", encode_libsvm(band_score("target"))).alias("banded"),
        F.when(F.col("status") == "ok", encode_libsvm(F.col("target"))).alias("direct"),
    ).orderBy("line_id").collect()
    for r, (value, banded, direct) in zip(out, CONVERT_CASES):
        assert r["banded"] == banded, value
        assert r["direct"] == direct, value
    statuses = {v: r["status"] for r, (v, _, _) in zip(out, CONVERT_CASES)}
    assert statuses[""] == "bad_target" and statuses[";;;"] == "no_fields"
    assert statuses["a;b;score"] == "bad_target"


def test_bands_are_monotone_and_right_closed(spark):
    df = spark.range(-50, 200).select(F.col("id").cast("int").alias("s"))
    rows = df.select("s", band_score("s").alias("b")).orderBy("s").collect()
    bands = [r["b"] for r in rows]
    assert bands == sorted(bands)
    by = {r["s"]: r["b"] for r in rows}
    assert (by[20], by[21], by[40], by[41], by[80], by[81], by[-50], by[199]) == (1, 2, 2, 3, 4, 5, 1, 5)


LIBSVM_CASES = [
    ("# comment", "skipped", None, None, None),
    ("", "skipped", None, None, None),
    ("   ", "skipped", None, None, None),
    ("  # indented comment", "skipped", None, None, None),
    ("1 1:1.50 2:0 3:2", "ok", 1.0, [1, 2, 3], [1.5, 0.0, 2.0]),
    ("2 2:4", "ok", 2.0, [2], [4.0]),
    ("3.0 1:2 ", "ok", 3.0, [1], [2.0]),
    ("4  1:1   7:-2e1", "ok", 4.0, [1, 7], [1.0, -20.0]),
    ("5", "ok", 5.0, [], []),
    ("1 0:1", "bad", None, None, None),
    ("1 2:1 1:1", "bad", None, None, None),
    ("1 1:1 1:2", "bad", None, None, None),
    ("1 1: 2:3", "bad", None, None, None),
    ("1 1:1,5", "bad", None, None, None),
    ("x 1:1", "bad", None, None, None),
    ("1\t1:1", "bad", None, None, None),
]


def test_libsvm_golden(spark):
    rows = [(i, v) for i, (v, *_) in enumerate(LIBSVM_CASES)]
    out = parse_libsvm(spark.createDataFrame(rows, "line_id long, value string")).orderBy("line_id").collect()
    for r, (value, status, label, idx, vals) in zip(out, LIBSVM_CASES):
        assert (r["status"], r["label"], r["indices"], r["values"]) == (status, label, idx, vals), value


def test_libsvm_dense_vectors(spark):
    df = parse_libsvm(spark.createDataFrame([(1, "1 1:1.50 2:0 3:2"), (2, "2 2:4")], "line_id long, value string"))
    got = {r["line_id"]: r["x"] for r in df.select("line_id", dense_features("indices", "values", 3).alias("x")).collect()}
    assert got == {1: [1.5, 0.0, 2.0], 2: [0.0, 4.0, 0.0]}


REQUEST_CASES = [
    ("15,100,2,0", True, [15.0, 100.0, 2.0, 0.0]),
    ("15 ,1e2,2,0,", True, [15.0, 100.0, 2.0, 0.0]),
    ("15,100,2,0,99", True, [15.0, 100.0, 2.0, 0.0, 99.0]),
    ("15,100", True, [15.0, 100.0]),
    ("15,x,2,0", False, None),
    ("1,5;2", False, None),
    ("n/a", False, None),
    ("", False, None),
    (None, False, None),
    (",,,", True, []),
    ("1,,2", False, None),
]


def test_request_parsing_golden(spark):
    rows = [(i, d) for i, (d, _, _) in enumerate(REQUEST_CASES)]
    out = parse_request_data(spark.createDataFrame(rows, "request_id long, data string")).orderBy("request_id").collect()
    for r, (data, parsed, values) in zip(out, REQUEST_CASES):
        assert (r["parsed"], r["values"]) == (parsed, values), data


def test_log_lines_golden(spark):
    rows = [
        (1, "u1", "10.0.0.1", dt.datetime(2024, 1, 1, 9, 5, 3), 'a<b & "c"'),
        (2, "u1", "10.0.0.1", dt.datetime(2024, 1, 2, 0, 0, 7), "it's"),
        (3, "u1", "10.0.0.1", dt.datetime(2024, 1, 2, 13, 0, 0), ""),
        (4, None, "10.0.0.1", dt.datetime(2024, 1, 2, 13, 0, 0), "x"),
        (5, "u1", "10.0.0.1", dt.datetime(2024, 1, 2, 13, 0, 0), None),
        (6, "<b>", "::1", dt.datetime(2024, 1, 3, 23, 59, 59), "a&amp;b"),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_name string, remote_addr string, received_at timestamp, msg string")
    out = {r["event_id"]: r for r in format_log_events(df).collect()}
    assert sorted(out) == [1, 2, 3, 6]
    assert out[1]["line"] == "9:05:03-> a&lt;b &amp; &quot;c&quot;"
    assert out[2]["line"] == "0:00:07-> it's" and out[2]["day"] == dt.date(2024, 1, 2)
    assert out[3]["line"] == "13:00:00-> "
    assert out[6]["user"] == "&lt;b&gt;" and out[6]["line"] == "23:59:59-> a&amp;amp;b"


def test_job_args_resolution(spark):
    rows = [
        (1, ["saveForest=m1", "dataset=d.libsvm", "numTrees=800", "numTrees=+32", "maxBins=1e2"]),
        (2, ["convertFire=a.csv", "loadForest=m2", "data=1,2", "fileAnswer=", "junk"]),
        (3, ["saveForest=m3", "numClasses="]),
        (4, ["a=b=c", "numClasses=abc", "loadForest==x"]),
        (5, []),
        (6, ["saveForest=m6"]),
    ]
    df = spark.createDataFrame(rows, "submission_id long, args array<string>")
    out = {r["submission_id"]: r for r in resolve_args(df).collect()}
    assert out[1]["status"] == "ok" and out[1]["num_trees"] == 32 and out[1]["max_bins"] == 16
    assert out[1]["commands"] == ["saveForest"] and out[1]["dataset"] == "d.libsvm"
    assert out[2]["status"] == "bad_args" and out[2]["commands"] == []
    assert out[3]["status"] == "bad_args"
    assert out[4]["status"] == "ok" and out[4]["num_classes"] == 6 and out[4]["load_forest"] == ""
    assert out[4]["commands"] == []
    assert out[5]["status"] == "ok" and out[5]["file_answer"] == "fileAnswer.txt"
    assert out[6]["dataset"] == "" and out[6]["commands"] == ["saveForest"]


@pytest.mark.parametrize("text,key,expected", [
    # messages below are made up for the test
    ("job=train\nstatus=ok\njob=predict", "job", "train"),
    ("status=ok\r\njob=convert\r\n", "status", "ok\r"),
    ("a.b=1\naxb=2", "a.b", "1"),
    ("x=1=2\n", "x", "1=2"),
    ("jobs=1\n job=2", "job", None),
    ("", "job", None),
    (None, "job", None),
])
def test_message_field(spark, text, key, expected):
    from ordinal_forest.functions import message_field

    df = spark.createDataFrame([(text,)], "msg string")
    assert df.select(message_field("msg", key).alias("v")).first()["v"] == expected
