"""The command-line launcher lists and runs jobs."""

from tabrisk.__main__ import main
from tabrisk.plans import jobs


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(jobs())


def test_run_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/auc"
    assert main(["run", "decision_auc", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "decision_auc", f"{data_root}/sf0.001", "--output", out, "--replace"]) == 0
