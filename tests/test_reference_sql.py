"""Every job with a reference statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from panelforge.plans import review_jobs
from tests.oracle import assert_same

JOB_MODULES = [
    "panelforge.plans.panel_jobs",
    "panelforge.plans.profile_jobs",
    "panelforge.plans.ranking_jobs",
    "panelforge.plans.selection_jobs",
    "panelforge.plans.export_jobs",
    "panelforge.plans.abt_jobs",
    "panelforge.plans.review_jobs",
    "panelforge.plans.client_jobs",
]


def _pairs():
    out = []
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and getattr(fn, "__module__", "") == mod_name:
                    out.append(pytest.param(fn, getattr(mod, attr), id=fn.__name__))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_changes(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    changes = review_jobs.export_change_report(spark, data_dir)
    assert_same(changes.drop("old_value", "new_value"), data_dir, review_jobs.EXPORT_CHANGES_SQL)
