"""Every report on empty tables: no failure, and the same answer as its SQL statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from orderlens.operators import reference_sql, reference_sql_names
from orderlens.sources.schema import TABLE_NAMES
from test_reference_sql import job


@pytest.fixture(scope="module")
def empty_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in (*TABLE_NAMES, "events"):
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", reference_sql_names())
def test_empty_tables_match_reference_sql(spark, empty_root, name):
    df = job(name)(spark, empty_root)
    ok, msg = same_rows(rows_of_spark(df), rows_of_duck(duck(empty_root), reference_sql(name)))
    assert ok, msg


@pytest.mark.parametrize("name", ["approx_persons_by_state", "delivery_time_quantiles_by_state",
                                  "customer_segments_kmeans", "churn_propensity_model", "late_delivery_risk"])
def test_empty_tables_give_empty_results(spark, empty_root, name, scratch):
    fn = job(name)
    df = fn(spark, empty_root, model_dir=scratch) if "model_dir" in fn.__code__.co_varnames \
        else fn(spark, empty_root)
    assert df.count() == 0
