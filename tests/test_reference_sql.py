"""Every job with reference SQL returns what the SQL states, on clean and on odd tables."""

import importlib
import pkgutil

import pytest

import quarry.plans
from quarry.plans import reference_sql, reference_sql_names
from quarry.testing import assert_same_rows, reference_rows


def _jobs():
    found = {}
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        m = importlib.import_module(f"quarry.plans.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(m, attr)
    return found


JOBS = _jobs()
NAMES = reference_sql_names()


def test_every_sql_has_a_job():
    assert not [n for n in NAMES if n not in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    cols, rows = reference_rows(reference_sql(name), data_dir)
    assert_same_rows(JOBS[name](spark, data_dir), cols, rows)
