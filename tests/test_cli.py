"""The command line finds every job and runs one end to end."""

from __future__ import annotations

import os

from riskloom import cli


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "cli-bands")
    assert cli.main(["risk_band_summary", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_options_are_numbers_tuples_or_text():
    assert dict(map(cli.option, ["seed=7", "clients_csv=/in/a=b.csv", "candidates=((1, 5, 0.1),)"])) == {
        "seed": 7, "clients_csv": "/in/a=b.csv", "candidates": ((1, 5, 0.1),)}
