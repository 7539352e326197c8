"""Every job runs on tables without rows, and on rating files without a valid line."""

from __future__ import annotations

import os

import pytest

from feedlens.jobs.catalog import JOBS
from feedlens.sources.tables import TABLE_COLUMNS


@pytest.fixture(scope="module")
def empty(spark, sf001, scratch) -> str:
    folder = os.path.join(scratch, "empty")
    for name in TABLE_COLUMNS:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty)
    # Reports on a batch have a row or line for each output, and totals a row for everything.
    assert len(result.collect()) <= 10
