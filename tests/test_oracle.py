"""Every library query that has DuckDB SQL stating its result, compared with DuckDB over the same tables.

Runs on sf0.01 and on the odd tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import inspect

import pytest

from armature.plans import analysis, clicks, experiment, jobs, orders, report
from helpers import assert_same_rows, duck, duck_rows, spark_rows
from conftest import data_root

MODULES = (orders, experiment, analysis, clicks, report, jobs)


def _pairs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or list(inspect.signature(fn).parameters) != ["spark", "tables_dir"]:
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append((name, fn, sql))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, folder, name, fn, sql):
    tables = f"{data_root()}/{folder}"
    df = fn(spark, tables)
    con = duck(tables)
    want_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == want_cols
    assert_same_rows(spark_rows(df), duck_rows(con, sql))
