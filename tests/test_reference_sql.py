"""Every folder job with reference SQL returns exactly the SQL's rows.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from payrisk.plans import folder as jobs
from payrisk.plans.sql import available, reference_sql
from tests.helpers import canon, duck

NAMES = [n for n in available() if hasattr(jobs, n)]
FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, where):
    folder = _folder(data_dir, where)
    df = getattr(jobs, name)(spark, folder)
    q = duck(folder).sql(reference_sql(name))
    assert df.columns == q.columns
    assert canon(df.collect()) == canon(q.fetchall())


def test_every_reference_sql_has_a_job():
    missing = [n for n in available() if not hasattr(jobs, n)]
    assert missing == []
