"""The command line lists every job and writes a job's result where asked."""

from spendgrid.__main__ import main
from spendgrid.plans.catalog import JOBS

from tests.conftest import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_the_result(spark, tmp_path):
    out = tmp_path / "out"
    assert main(["run", "merchant_dimension", data_dir("sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == JOBS["merchant_dimension"](spark, data_dir("sf0.001")).count()
