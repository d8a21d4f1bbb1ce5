"""Odd upload lines, files sent again, tied medians and models that outlive a fit."""
from tabrisk.operators.median import exact_median
from tabrisk.operators.positions import with_position
from tabrisk.operators.tuning import summarise_grid
from tabrisk.plans.uploads import ingest_uploads
from tabrisk.sources.uploads import judge_upload_lines, split_csv_fields

HEADER = ("age,income,loan_amount,credit_utilization,repayment_history,"
          "num_existing_loans,employment_type,age_group,label")
GOOD = "30,50000,9000,0.5,7,1,Salaried,Middle,1"


def _fields(spark, *lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [row[0] for row in df.select(split_csv_fields(df.line)).collect()]


def test_fields_split_outside_quotes_only(spark):
    long = "x," * 50_000
    assert _fields(spark, '1,ab"c,d"e,2', f'"{long}",3', 'a,"b""c",', '""""') == [
        ["1", 'ab"c,d"e', "2"], [long, "3"], ["a", 'b"c', None], ['"']]


def test_trailing_carriage_return_is_a_bad_value(spark):
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, GOOD), ("f", 3, GOOD + "\r")],
                                  "file_name string, line_no int, line string")
    assert {r.line_no: r.status for r in judge_upload_lines(lines).collect()} == {
        1: "header", 2: "valid", 3: "quarantine"}


def test_file_sent_again_replaces_both_verdicts(spark, scratch):
    def send(*lines):
        rows = [("f", i + 1, line) for i, line in enumerate([HEADER, *lines])]
        ingest_uploads(spark.createDataFrame(rows, "file_name string, line_no int, line string"),
                       f"{scratch}/t", replace_files=True)
        return {(r.line_no, r.status) for r in spark.read.parquet(f"{scratch}/t").collect()}

    assert send(GOOD, "bad") == {(1, "header"), (2, "valid"), (3, "quarantine")}
    assert send("bad", GOOD) == {(1, "header"), (2, "quarantine"), (3, "valid")}
    assert send() == {(1, "header")}


def test_median_with_more_ties_than_the_limit(spark):
    tied = spark.range(5_000).selectExpr("if(id < 4000, 7.0, double(id)) as x")
    assert exact_median(tied, "x", 100) == 7.0
    halves = spark.range(5_000).selectExpr("if(id < 2500, 1.0, 2.0) as x")
    assert exact_median(halves, "x", 100) == 1.5


def test_equal_settings_tie_to_the_lower_index(spark):
    aucs = [0.1, 0.7, 0.3]
    rows = [(s, f, 0.1 * s, 10, aucs[f]) for s, order in ((0, (0, 1, 2)), (1, (2, 1, 0))) for f in order]
    for given in (rows, rows[::-1]):
        grid = summarise_grid(spark.createDataFrame(
            given, "param_index int, fold int, reg_param double, max_iter int, auc double"))
        assert [r.param_index for r in grid.where("is_best").collect()] == [0]


def test_positions_are_gapless_in_each_group(spark):
    rows = spark.range(2_000).selectExpr("if(id % 3 = 0, null, id % 3) as g", "id")
    placed = with_position(rows, ["g"], ["id"]).collect()
    for g in (None, 1, 2):
        own = sorted((r.id, r.position) for r in placed if r.g == g)
        assert [p for _, p in own] == list(range(len(own)))
