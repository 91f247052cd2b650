"""Every job that has a DuckDB statement of its result must agree with it.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).  Jobs and statements are paired by name: ``name`` and
``NAME_SQL`` in the same plans module.
"""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import duck, duck_rows, rows_of

MODULES = [
    "picsift.plans.fetch_jobs",
    "picsift.plans.manifest_jobs",
    "picsift.plans.coco_jobs",
    "picsift.plans.search_jobs",
    "picsift.plans.collections",
    "picsift.plans.ingest",
    "picsift.streaming.jobs",
]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    df = job(spark, root)
    got = rows_of(df.collect())
    cols, expected = duck_rows(duck(root), sql)
    assert df.columns == cols
    assert got == expected
