"""Every query with a reference SQL statement returns exactly what DuckDB returns for it."""

from __future__ import annotations

import pytest

from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from orderlens.operators import reference_sql, reference_sql_names
from orderlens.plans import kpis, models, pipelines
from orderlens.streaming import jobs as streams
from conftest import data_dir


def job(name):
    for module in (kpis, pipelines, models):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    fn = getattr(streams, f"run_{name}", None)
    if callable(fn):
        return fn
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, tables):
    root = data_dir(tables)
    df = job(name)(spark, root)
    con = duck(root)
    sql = reference_sql(name)
    assert [f.name for f in df.schema] == [d[0] for d in con.execute(sql).description]
    ok, msg = same_rows(rows_of_spark(df), rows_of_duck(con, sql))
    assert ok, msg
