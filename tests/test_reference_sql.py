"""Every job with reference SQL returns what the SQL states, on two table sets.

The small tables are regular; the odd tables hold nulls, repeated rows,
repeated keys, ties and dirty spellings.
"""

import pytest

from emiscope import jobs
from emiscope.plans.reference_sql import reference_names, reference_sql
from helpers import assert_matches_sql, duck

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, con, reference_sql(name))
