"""Jobs that append alerts: rows match the reference SQL apart from the open flag_id."""

import os

import pytest

from payrisk.plans import folder as jobs
from payrisk.plans.sql import without_keys
from tests.helpers import canon, duck


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", without_keys.available())
def test_alert_rows_match_apart_from_the_key(spark, data_dir, name, where):
    folder = os.path.join(data_dir, where)
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    q = duck(folder).sql(without_keys.reference_sql(name))
    cols = q.columns
    assert [c for c in df.columns if c != "flag_id"] == cols
    assert canon([tuple(r[c] for c in cols) for r in rows]) == canon(q.fetchall())
    ids = [r["flag_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)


def test_new_flag_ids_are_above_existing_ones(spark, data_dir):
    from payrisk.sources.tables import load_table
    folder = os.path.join(data_dir, "sf0.001")
    top = max(r["flag_id"] for r in load_table(spark, folder, "fraud_flags").collect())
    assert min(r["flag_id"] for r in jobs.fraud_scan(spark, folder).collect()) > top
