"""Every runnable job by name, for the command line.

A job is a public function of a job module that takes (spark, folder) first and
returns its result DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.jobs import (
    approximate_jobs,
    data_quality,
    loading,
    model_jobs,
    rating_insights,
    rating_reports,
    review_jobs,
    stream_jobs,
)

MODULES = (
    rating_reports, rating_insights, loading, data_quality, review_jobs, approximate_jobs, model_jobs, stream_jobs,
)


def _is_job(module, name: str, member) -> bool:
    own = inspect.isfunction(member) and member.__module__ == module.__name__ and not name.startswith("_")
    return own and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member for module in MODULES for name, member in vars(module).items() if _is_job(module, name, member)
}
