"""Package hygiene: the library stands alone and every job is reachable by name."""

from __future__ import annotations

import ast
import sys
import pathlib

import feedlens
from feedlens.jobs.catalog import JOBS

ROOT = pathlib.Path(feedlens.__file__).parent


def test_library_imports_only_itself_and_public_packages():
    allowed = {"feedlens", "pyspark", "pandas", "numpy", "pyarrow", "regex", "tiktoken", "tokenizers"}
    stdlib = sys.stdlib_module_names
    for path in ROOT.rglob("*.py"):
        tree = ast.parse(path.read_text(encoding="utf-8"))
        for node in ast.walk(tree):
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom):
                names = [node.module or ""]
            else:
                continue
            for name in names:
                assert name.split(".")[0] in allowed | stdlib, (path, name)


def test_every_catalogued_job_takes_a_session_and_a_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "folder"] or params[:2] == ["spark", "landing"], name
