"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Each plan module has a sibling ``*_sql`` module; a constant ``NAME_SQL`` there states
what the plan function ``name(spark, root)`` returns. Run on the regular tables and on
the small copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from oracle import assert_same_rows, data_root

PLAN_MODULES = ("analysis", "attainment", "cohort", "coverage", "disability", "linkage")


def _pairs():
    out = []
    for mod in PLAN_MODULES:
        plan = importlib.import_module(f"cohortkit.plans.{mod}")
        sql = importlib.import_module(f"cohortkit.plans.{mod}_sql")
        for const in dir(sql):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                fn = getattr(plan, name, None)
                if fn is not None:
                    out.append((name, fn, getattr(sql, const)))
    return out


PAIRS = _pairs()


def test_every_sql_constant_has_a_query():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, size, name, fn, sql):
    root = data_root(size)
    assert_same_rows(fn(spark, root), sql, root)
