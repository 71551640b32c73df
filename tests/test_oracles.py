"""Every job with a DuckDB statement returns the same rows as the statement (sf0.01 and odd rows)."""

import os

import duckdb
import pytest

from paytide import jobs
from paytide.oracles import ORACLES
from tests.helpers import bag

TABLES = ["raw_transactions", "landing_lines", "landing_objects", "load_history"]


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{base}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, base)
    cur = _duck(base).execute(ORACLES[name])
    columns = [d[0] for d in cur.description]
    assert columns == got.columns
    from collections import Counter
    from tests.helpers import norm
    want = Counter(tuple(norm(v) for v in row) for row in cur.fetchall())
    assert bag(got) == want
