"""The command-line runner."""

import pytest

from tabkit import storage
from tabkit.__main__ import JOB_NAMES, jobs, main


def test_every_listed_job_exists():
    assert set(jobs()) == JOB_NAMES


def test_runner_writes_a_new_folder(spark, tables_small):
    out = storage.fresh_folder(spark, "test", "cli")
    assert main(["travellers_by_sex", "--tables", tables_small, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["travellers_by_sex", "--tables", tables_small, "--out", out], spark=spark)


def test_runner_rejects_unknown_jobs(spark):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--tables", "x", "--out", "y"], spark=spark)
