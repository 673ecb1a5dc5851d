import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from epipanel.sources.files import read_csv, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("onset", T.DateType()),
        T.StructField("n_cases", T.LongType()),
        T.StructField("porc_deaths", T.DoubleType()),
    ]
)

# Odd rows on purpose: nulls in every column, padded codes, separators and
# quotes inside text, an empty string and a zero rate.
ROWS = [
    ("SP", dt.date(2021, 1, 3), 12, 8.333333333333334),
    (" RJ ", dt.date(2021, 2, 28), 0, None),
    ("a,b", None, 5, 0.0),
    ('say "x"', dt.date(2020, 12, 31), None, 100.0),
    (None, dt.date(2021, 1, 4), 1, 50.0),
    ("", dt.date(2021, 1, 5), 2, 12.5),
]


def test_csv_round_trip_is_exact(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "table")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), out)
    back = read_csv(spark, out, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_csv_nulls_are_written_as_na(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "table")
    write_csv(spark.createDataFrame([(None, None, None, None)], SCHEMA), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    header = "state,onset,n_cases,porc_deaths"
    # Every part file starts with the header; the one data row is all NA.
    assert [v for v in lines if v != header] == ["NA,NA,NA,NA"]


def test_semicolon_extract_reads_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("state;onset;n_cases;porc_deaths\n")
        f.write("SP;2021-01-03;12;8.5\n")
        f.write("RJ;NA;NA;NA\n")
        f.write(" MG ;2021-01-04;0;0\n")
    back = read_csv(spark, folder, SCHEMA, sep=";")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [
            ("SP", dt.date(2021, 1, 3), 12, 8.5),
            ("RJ", None, None, None),
            (" MG ", dt.date(2021, 1, 4), 0, 0.0),
        ],
        key=repr,
    )
