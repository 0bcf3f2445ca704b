"""Validation rules of raw CSV export lines on hand-made lines."""

from riskscan.sources import csv_lines as L

GOOD = "12," + ",".join(["1.5"] * 28) + ",9.99," + '"1"'


def classify(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    return {r["line_no"]: (r["kind"], r["reason"]) for r in L.classify_lines(df).collect()}


def test_line_kinds_and_reasons(spark):
    # Deliberately broken lines, made up for this test.
    lines = [
        '"Time","V1"',
        "",
        "   \r",
        GOOD,
        GOOD + "\r",
        GOOD + "   ",
        GOOD + ",extra",
        "12.5" + GOOD[2:],
        GOOD.replace("9.99", "n/a"),
        GOOD.replace("9.99", "12,50"),
        GOOD.replace('"1"', '" 1"'),
        GOOD.replace('"1"', '"2"'),
        GOOD.replace('"1"', "0"),
        GOOD.replace("9.99", "NaN").replace("1.5,", "1e+05,", 1).replace("1.5,", "-2.1e-05,", 1).replace("1.5,", ",", 1),
        GOOD.replace("9.99", "nan"),
    ]
    got = classify(spark, lines)
    assert got[1] == ("header", None)
    assert got[2] == ("empty", None) and got[3] == ("empty", None)
    assert got[4] == got[5] == got[6] == ("record", None)
    assert got[7][1] == L.BAD_FIELD_COUNT
    assert got[8][1] == L.BAD_TIME
    assert got[9][1] == L.BAD_NUMBER
    assert got[10][1] == L.BAD_FIELD_COUNT
    assert got[11][1] == L.BAD_LABEL and got[12][1] == L.BAD_LABEL
    assert got[13] == ("record", None)
    assert got[14] == ("record", None)
    assert got[15][1] == L.BAD_NUMBER


def test_records_parse_and_repeat_once(spark):
    text = GOOD.replace("1.5,", "1e+05,", 1).replace("1.5,", ",", 1).replace("9.99", "NaN")
    df = spark.createDataFrame(
        [("b.csv", 3, text), ("a.csv", 9, text + "\r"), ("a.csv", 2, GOOD)],
        "file_name string, line_no long, line string",
    )
    valid = L.classify_lines(df).where("reason IS NULL")
    rows = L.parse_records(L.first_occurrences(valid)).collect()
    got = {r["text"] if "text" in r else None: r for r in rows}
    assert len(rows) == 2
    first = [r for r in rows if r["line_no"] == 9][0]
    assert first["file_name"] == "a.csv" and first["V1"] == 100000.0 and first["V2"] is None
    assert first["Amount"] != first["Amount"] and first["Class"] == 1 and first["Time"] == 12.0
