"""Upload parsing and CSV round trips on small made-up rows."""

import math
from datetime import datetime

from pyspark.sql import types as T

from tabrisk.sources.csv_io import csv_read, csv_write
from tabrisk.sources.uploads import parse_upload_lines

HEADER = "age,income,loan_amount,credit_utilization,repayment_history,num_existing_loans,employment_type,age_group,label"


def test_parse_upload_lines(spark):
    # Made-up upload lines covering quoting, padding and malformed values.
    lines = [
        ("f1", 1, "﻿" + HEADER.upper()),
        ("f1", 2, "30,50000,10000,0.25,5,1,Salaried,Middle,1"),
        ("f1", 3, ",50000,10000,,5,1,,Middle,"),
        ("f1", 4, '41,60000,20000,0.5,3,2,"Self-Employed, part time",Middle,0'),
        ("f1", 5, '41,60000,20000,0.5,3,2,"say ""hi""",Middle,0'),
        ("f1", 6, "41,60000,20000,0.5,3,2,Salaried,Middle,0,extra"),
        ("f1", 7, "41,60000"),
        ("f1", 8, "41,N/A,20000,0.5,3,2,Salaried,Middle,0"),
        ("f1", 9, "41,60000,20000,1e309,3,2,Salaried,Middle,0"),
        ("f1", 10, "41,60000,20000,NaN,3,2,Salaried,Middle,0"),
        ("f1", 11, "41, 60000,20000,0.5,3,2,Salaried,Middle,0"),
        ("f1", 12, "41,60000,20000,0.5,3,2,Salaried,Middle,1   "),
        ("f1", 13, ""),
        ("f1", 14, "41,99999999999,20000,0.5,3,2,Salaried,Middle,0"),
        ("f1", 15, "-3,60000,20000,.5,3,2, Salaried ,Middle,0"),
        ("f2", 1, "not,the,header"),
        ("f2", 2, "30,50000,10000,0.25,5,1,Salaried,Middle,1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    valid, quarantine = parse_upload_lines(df)
    got = {(r.file_name, r.line_no): r for r in valid.collect()}
    assert sorted(got) == [("f1", 2), ("f1", 3), ("f1", 4), ("f1", 5), ("f1", 15), ("f2", 2)]
    assert got[("f1", 3)].age is None and got[("f1", 3)].employment_type is None
    assert got[("f1", 3)].label is None and got[("f1", 3)].credit_utilization is None
    assert got[("f1", 4)].employment_type == "Self-Employed, part time"
    assert got[("f1", 5)].employment_type == 'say "hi"'
    assert got[("f1", 15)].age == -3 and got[("f1", 15)].employment_type == " Salaried "
    assert got[("f1", 15)].credit_utilization == 0.5
    bad = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert bad == {
        ("f1", 6): "field_count", ("f1", 7): "field_count", ("f1", 8): "bad_value",
        ("f1", 9): "bad_value", ("f1", 10): "bad_value", ("f1", 11): "bad_value",
        ("f1", 12): "bad_value", ("f1", 14): "bad_value",
    }


def test_csv_round_trip_keeps_every_value(spark, scratch):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("s", T.StringType()),
    ])
    # Made-up text values that CSV defaults would alter.
    texts = [None, "", "  padded  ", "\ttab", 'quote " inside', "comma, inside", "line\nbreak",
             "naïve – ünïcødé", "back\\slash\"", "NaN", '""',
             "\r\n", "\\n is no break\n", "\\\\b\\\r", "\\"]
    rows = [(i, datetime(2024, 1, 2, 3, 4, 5, 123456 + i), float("nan") if i == 3 else i / 7,
             None if i == 4 else i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/csv"
    csv_write(df, path)
    csv_write(df, path, replace=True)
    back = {r.id: r for r in csv_read(spark, path, schema).collect()}
    assert len(back) == len(rows)
    for r in rows:
        b = back[r[0]]
        assert b.ts == r[1]
        assert (math.isnan(b.x) and math.isnan(r[2])) or b.x == r[2]
        assert b.n == r[3]
        assert b.s == r[4]


def test_large_csv_file_is_read_by_many_tasks(spark, scratch):
    # Made-up text in which every row has line breaks, quotes and backslashes.
    rows = spark.range(20_000).selectExpr(
        "id", r"""concat('first, "', id, '"', char(10), 'second \\\\n', char(13), char(10), repeat('x', id % 50)) as s""")
    path = f"{scratch}/one_file"
    csv_write(rows.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = csv_read(spark, path, rows.schema)
        assert len(back.inputFiles()) == 1 and back.rdd.getNumPartitions() >= 8
        assert back.count() == 20_000 and back.exceptAll(rows).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_of_other_tools_keeps_quoted_breaks(spark, scratch, tmp_path):
    # A made-up file with a quoted line break and a plain backslash.
    (tmp_path / "a.csv").write_text('id,s\n1,"one\ntwo"\n2,C:\\new\n')
    got = csv_read(spark, str(tmp_path), quoted_breaks=True).orderBy("id").collect()
    assert [(r.id, r.s) for r in got] == [(1, "one\ntwo"), (2, "C:\\new")]
