"""Every named job against its DuckDB statement, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from labrev.plans import jobs, jobs_sql
from tests.conftest import assert_same_as_sql, data_dir, duck_for

JOBS_WITH_SQL = sorted(
    name.removesuffix("_SQL").lower()
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name.removesuffix("_SQL").lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    con = duck_for(folder)
    yield folder, con
    con.close()


def test_every_statement_has_a_job():
    statements = {n.removesuffix("_SQL").lower() for n in dir(jobs_sql) if n.endswith("_SQL")}
    assert statements - set(JOBS_WITH_SQL) == {"build_report"}
    assert len(JOBS_WITH_SQL) >= 55


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    assert_same_as_sql(df, con, getattr(jobs_sql, f"{name.upper()}_SQL"))
