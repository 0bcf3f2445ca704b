"""The detectors and the profile on headered CSV exports without a key.

All rows and export lines here are made up for the tests.
"""

import math
import random

import pytest
from riskscan.sources import csv_lines as L
from riskscan.sources.csv import csv_scan

HEADER = '"Time","Width","Class"'


def export_lines(spark, texts):
    rows = [("a.csv", i, t) for i, t in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.fixture(scope="module")
def headered_csv(spark, tmp_path_factory):
    """Two clouds of rows, one of them fraud, in the columns of a card payment export."""
    rng = random.Random(2)
    names = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]
    path = tmp_path_factory.mktemp("export") / "payments.csv"
    rows = [",".join(f'"{n}"' for n in names)]
    for i in range(300):
        fraud = int(i % 10 == 0)
        rows.append(",".join([str(i)] + [f"{rng.gauss(8 * fraud, 1):.4f}" for _ in range(29)] + [f'"{fraud}"']))
    path.write_text("\n".join(rows + rows[1:3]) + "\n")  # two records stand twice
    return csv_scan(spark, str(path))


def test_only_complete_records_are_usable(spark):
    good = ["1,2.5,0", '1e2,-.5,"1"  \r', "1,2.5,0"]
    bad = ["", "1,2", "1,2,3,0", "1,NaN,0", "1,,0", "1, 2,0", "1,2,2", "x,2,0"]
    lines = export_lines(spark, good + bad)
    columns = L.header_columns(lines)
    assert columns == ["Time", "Width", "Class"]
    rows = L.labelled_records(lines, columns)
    assert rows.count() == 12
    assert sorted(map(tuple, rows.where("usable").drop("usable").collect())) == [(1.0, 2.5, 0), (1.0, 2.5, 0), (100.0, -0.5, 1)]
    with pytest.raises(ValueError, match="no header"):
        L.header_columns(lines.where("line_no > 0"))


def test_field_profile_counts_every_field_once(spark):
    lines = export_lines(spark, ["1,2,0", "3,NaN,1,9", '"5",x', "", ",,0", "7, 1,0"])
    got = {r["column"]: tuple(r)[1:] for r in L.field_profile(lines, L.header_columns(lines)).collect()}
    assert got["Time"] == (4, 4.0, pytest.approx(math.sqrt(20 / 3)), 1.0, 7.0, 1, 0)
    assert got["Class"][0] == 4 and got["Class"][5:] == (1, 0)
    n, mean, _, low, high, empty, invalid = got["Width"]
    assert (n, low, empty, invalid) == (2, 2.0, 1, 2) and math.isnan(mean) and math.isnan(high)
