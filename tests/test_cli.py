"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from feedlens.__main__ import main
from feedlens.jobs.catalog import JOBS


def test_cli_writes_a_job_result(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "cli_genres")
    assert main(["genre_ratings_report", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["genre", "avg_rating", "n"]
    assert main(["--list"]) == 0
    assert "genre_ratings_report" in capsys.readouterr().out
    assert len(JOBS) >= 80
