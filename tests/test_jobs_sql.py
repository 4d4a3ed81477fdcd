"""Every job that has reference SQL, compared with DuckDB on regular and dirty tables."""

import pytest

from quarry.plans import coursework, feeds, journeys, schema, transactions, weblogs
from tests.oracle import assert_same, duckdb_connection

MODULES = [weblogs, transactions, feeds, schema, journeys, coursework]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, module, name):
    root = f"{data_dir}/{folder}"
    df = getattr(module, name)(spark, root)
    assert_same(df, duckdb_connection(root), getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_hosts_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in weblogs.approx_distinct_hosts_per_day(spark, root).collect()}
    exact = dict(duckdb_connection(root).execute(weblogs.EXACT_HOSTS_PER_DAY_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
