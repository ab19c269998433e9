"""Every job that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from fleetlens.plans import reference_sql, reference_sql_names
from fleetlens.plans.catalog import JOBS
from helpers import assert_same_rows, duck
from conftest import data_dir

# An acceleration is a small difference of two speeds, and the course of a short
# step rests on the last digits of its coordinates.
TOLERANCE = {"track_kinematics": (1e-6, 1e-5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    job = JOBS[name]
    df = job(spark, root)
    rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    expected = con.execute(reference_sql(name)).fetchall()
    rel, absolute = TOLERANCE.get(name, (1e-6, 1e-6))
    assert_same_rows(rows, expected, df.columns, tol=rel, abs_tol=absolute)
