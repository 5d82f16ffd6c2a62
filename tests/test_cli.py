import os

from shopledger.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpis" in listed and "full_analysis_run" in listed and listed == job_names()


def test_writes_a_result_to_a_new_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["kpis", f"{data_root}/sf0.001", "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1
