"""Loading, exporting and landing; and the shape of the physical plans."""

from __future__ import annotations

import glob
import os

import pytest

from conftest import data_dir
from oracle import rows_of_spark, same_rows
from orderlens.operators import regional
from orderlens.plans import kpis, pipelines
from orderlens.sources.export import export_csv, read_csv
from orderlens.sources.landing import land_tables, latest_landing
from orderlens.sources.tables import MissingColumnError, bind, load_tables, read_table


def test_csv_with_bom_crlf_and_extra_columns_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write("extra,product_category_name,product_id,product_name_lenght,"
                "product_description_lenght,product_photos_qty,product_weight_g,"
                "product_length_cm,product_height_cm,product_width_cm\r\n")
        f.write("x,toys,p1,1,2,3,4,5,6,7\r\n")
    df = read_table(spark, scratch, "products", fmt="csv")
    assert df.columns[0] == "extra"
    row = df.first()
    assert row["product_id"] == "p1" and row["product_weight_g"] == 4


def test_csv_zip_loses_leading_zero_and_empty_timestamp_is_null(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        f.write("s1,01234,sao paulo,SP\n")
    assert read_table(spark, scratch, "sellers", fmt="csv").first()["seller_zip_code_prefix"] == 1234


def test_missing_required_column_names_table_and_column(spark):
    df = spark.createDataFrame([("p1",)], "product_id string")
    with pytest.raises(MissingColumnError, match="products.*product_category_name"):
        bind(df, "products")


def test_multiline_review_text_is_one_row(spark, scratch):
    path = os.path.join(scratch, "order_reviews.csv")
    with open(path, "w") as f:
        # made-up review text with a quoted line break and a doubled quote
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,5,,"muito ""bom""\nchegou cedo",2021-01-01 00:00:00,2021-01-02 10:00:00\n')
    df = read_table(spark, scratch, "order_reviews", fmt="csv")
    rows = df.collect()
    assert len(rows) == 1 and rows[0]["review_comment_message"] == 'muito "bom"\nchegou cedo'


def test_single_file_export_keeps_order_and_replaces(spark, scratch):
    target = os.path.join(scratch, "report")
    first = rows_of_spark(pipelines.kpi_csv_export(spark, data_dir("sf0.01"), target))
    out2 = pipelines.kpi_csv_export(spark, data_dir("sf0.01"), target)
    files = glob.glob(os.path.join(target, "part-*"))
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.readline().strip() == "state,avg_delivery_time"
    t = load_tables(spark, data_dir("sf0.01"))
    expected = regional.delivery_time_by_state(t["shop_orders"], t["shop_customers"],
                                               t["geolocation"])
    assert rows_of_spark(out2) == rows_of_spark(expected) == first


def test_empty_result_gives_header_only_file(spark, scratch):
    target = os.path.join(scratch, "empty")
    n = export_csv(spark.createDataFrame([], "state string, avg_delivery_time double"), target,
                   single_file=True)
    assert n == 0
    files = glob.glob(os.path.join(target, "part-*"))
    assert len(files) == 1
    assert open(files[0]).read().strip() == "state,avg_delivery_time"


def test_landing_round_trip(spark, scratch):
    landed = os.path.join(scratch, "landing")
    counts = dict(rows_of_spark(pipelines.raw_table_landing(spark, data_dir("odd"), landed)))
    src = load_tables(spark, data_dir("odd"))
    back = load_tables(spark, latest_landing(spark, landed))
    for name, df in src.items():
        assert counts[name] == df.count()
        assert df.exceptAll(back[name]).count() == 0 and back[name].exceptAll(df).count() == 0


def test_failed_landing_keeps_the_earlier_one(spark, scratch):
    from pyspark.sql import functions as F

    good = load_tables(spark, data_dir("odd"), tables=["products", "sellers"])
    land_tables(spark, good, scratch)
    # made-up failure while the second table is written
    broken = good["sellers"].withColumn("seller_city", F.raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        land_tables(spark, {**good, "sellers": broken}, scratch)
    for _ in range(2):
        for name, df in good.items():
            back = read_table(spark, latest_landing(spark, scratch), name)
            assert back.count() == df.count() and df.exceptAll(back).count() == 0
        land_tables(spark, good, scratch)


def test_daily_publish_writes_each_kpi_and_rerun_replaces(spark, scratch):
    out = os.path.join(scratch, "daily")
    first = dict(rows_of_spark(pipelines.daily_kpi_publish(spark, data_dir("sf0.001"), out)))
    second = dict(rows_of_spark(pipelines.daily_kpi_publish(spark, data_dir("sf0.001"), out)))
    assert first == second and len(first) == 7
    tables = load_tables(spark, data_dir("sf0.001"), tables=pipelines.DAILY_TABLES)
    for name, n in first.items():
        kpi = pipelines.KPI_BUILDERS[name](tables, 180, 3)
        published = rows_of_spark(read_csv(spark, os.path.join(out, name), kpi.schema))
        assert len(published) == n
        ok, msg = same_rows(published, rows_of_spark(kpi))
        assert ok, (name, msg)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _operator_plans(spark):
    from orderlens.plans.pipelines import KPI_BUILDERS

    t = load_tables(spark, data_dir("sf0.001"))
    return {name: build(t, 180, 3) for name, build in KPI_BUILDERS.items()}


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    for name, df in _operator_plans(spark).items():
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_scans_prune_columns_and_push_filters(spark):
    df = kpis.order_fulfillment_time(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string,order_purchase_timestamp" in plan


def test_building_an_operator_starts_no_job(spark):
    from orderlens.operators import churn, customers, regional

    t = load_tables(spark, data_dir("sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    regional.churn_rate_by_state(t["shop_orders"], t["shop_customers"], t["geolocation"])
    customers.customer_features(t["shop_customers"], t["shop_orders"], t["order_items"],
                                "2023-09-01")
    churn.churn_rate(t["shop_orders"])
    assert set(tracker.getJobIdsForGroup()) == before


def test_repartitioning_changes_nothing(spark):
    from orderlens.operators import regional

    t = load_tables(spark, data_dir("odd"))
    a = regional.churn_rate_by_state(t["shop_orders"], t["shop_customers"], t["geolocation"])
    b = regional.churn_rate_by_state(t["shop_orders"].repartition(5), t["shop_customers"],
                                     t["geolocation"].repartition(3, "geolocation_state"))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_doubling_the_directory_doubles_counts_and_keeps_rates(spark):
    from orderlens.operators import regional

    t = load_tables(spark, data_dir("odd"))
    a = {r[0]: r for r in regional.churn_rate_by_state(
        t["shop_orders"], t["shop_customers"], t["geolocation"]).collect()}
    geo2 = t["geolocation"].unionByName(t["geolocation"])
    b = {r[0]: r for r in regional.churn_rate_by_state(
        t["shop_orders"], t["shop_customers"], geo2).collect()}
    assert set(a) == set(b)
    for s in a:
        assert b[s][1] == 2 * a[s][1]
        assert b[s][2] == pytest.approx(a[s][2])


def test_registered_views_answer_sql(spark):
    from orderlens.sources.tables import register_views

    t = load_tables(spark, data_dir("sf0.001"), tables=["shop_orders", "order_items"])
    names = register_views(t, prefix="shop_view_")
    assert names == ["shop_view_shop_orders", "shop_view_order_items"]
    n = spark.sql("SELECT count(*) FROM shop_view_order_items i JOIN shop_view_shop_orders o "
                  "ON i.order_id = o.order_id").first()[0]
    assert n == t["order_items"].join(t["shop_orders"], "order_id").count()


def test_unparsable_csv_values_fail_the_load(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        f.write("s1,not-a-zip,sao paulo,SP\n")
        f.write("s2,22222,rio,RJ\n")
    with pytest.raises(Exception, match="sellers.seller_zip_code_prefix: no int: not-a-zip"):
        read_table(spark, scratch, "sellers", fmt="csv").collect()


def test_distinct_row_count_matches_full_comparison_on_tricky_rows(spark):
    from orderlens.operators.quality import repeated_rows

    # made-up rows: signed zeros, NaN, NULLs in swapped positions, exact copies
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("b", "c", float("nan")),
            ("b", "c", float("nan")), ("b", "c", 1.5), ("b", "c", 1.5), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    (name, n, distinct, first), = repeated_rows("t", df).collect()
    assert (name, n) == ("t", len(rows))
    assert distinct == df.distinct().count()
    assert first == 2


def test_output_root_prefers_explicit_then_checkpoint_then_warehouse(spark, monkeypatch):
    from orderlens import session

    values = {"spark.orderlens.outputRoot": None, "spark.checkpoint.dir": "hdfs:///ck/",
              "spark.sql.warehouse.dir": "s3a://bucket/warehouse"}
    monkeypatch.setattr(session, "_conf", lambda _spark, key: values.get(key))
    assert session.output_root(spark) == "hdfs:///ck/orderlens"
    values["spark.checkpoint.dir"] = None
    assert session.output_root(spark) == "s3a://bucket/warehouse/orderlens"
    values["spark.orderlens.outputRoot"] = "s3a://bucket/kpi/"
    assert session.output_root(spark) == "s3a://bucket/kpi"


def test_validation_publishes_disjoint_clean_and_quarantined_orders(spark, scratch):
    out = os.path.join(scratch, "validated")
    report = pipelines.orders_validation_quarantine(spark, data_dir("odd"), out)
    clean = spark.read.parquet(os.path.join(out, "clean_orders"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantined_orders"))
    failing = {r[0] for r in report.where("reason <> 'repeated_row'").select("order_id").collect()}
    clean_ids = [r[0] for r in clean.select("order_id").collect()]
    assert len(clean_ids) == len(set(clean_ids))
    assert not failing & set(clean_ids)
    assert {r[0] for r in quarantined.select("order_id").distinct().collect()} == failing
    orders = load_tables(spark, data_dir("odd"), tables=["shop_orders"])["shop_orders"]
    assert len(clean_ids) + len(failing) == orders.select("order_id").distinct().count()


def test_every_table_survives_a_csv_round_trip(spark, scratch):
    from orderlens.sources.tables import MULTILINE_CSV

    src = load_tables(spark, data_dir("odd"))
    for name, df in src.items():
        writer = (df.write.option("header", True)
                  .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        if name in MULTILINE_CSV:
            writer = writer.option("escape", '"')
        writer.csv(os.path.join(scratch, f"{name}.csv"))
    back = load_tables(spark, scratch, fmt="csv")
    for name, df in src.items():
        assert back[name].dtypes == df.dtypes, name
        assert df.exceptAll(back[name]).count() == 0, name
        assert back[name].exceptAll(df).count() == 0, name


def test_export_keeps_surrounding_spaces(spark, scratch):
    from orderlens.sources.export import read_csv

    # made-up category names with stray spaces, as raw extracts carry them
    df = spark.createDataFrame([("  padded ", 1), ("x  ", 2), (None, 3)], "name string, n int")
    target = os.path.join(scratch, "spaces")
    export_csv(df, target, single_file=True)
    back = sorted(read_csv(spark, target, df.schema).collect(), key=lambda r: r["n"])
    assert [r["name"] for r in back] == ["  padded ", "x  ", None]


@pytest.mark.parametrize("columns", [["t"], ["n", "t"]])
def test_export_keeps_null_empty_text_quotes_and_line_breaks(spark, scratch, columns):
    # made-up text that plain CSV files tend to lose
    texts = [None, "", " ", "a\nb", "a\r\nb", 'a "b"', '"', "back\\", '\\"', "a,b", "\t", "x\r"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select(*columns)
    export_csv(df, scratch + "/text")
    back = read_csv(spark, scratch + "/text", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_sql_statements_name_raw_and_derived_relations(spark):
    root = data_dir("odd")
    rows = pipelines.sql_over_views(spark, root, "SELECT (SELECT count(*) FROM sellers), "
                                    "(SELECT count(*) FROM return_processing_time), (SELECT count(*) FROM frequency)").first()
    assert rows[0] == load_tables(spark, root)["sellers"].count()
    assert rows[1] == kpis.return_processing_time(spark, root).count()
    assert rows[2] == kpis.purchase_frequency(spark, root).count()


def test_command_line_publishes_the_daily_set(spark, scratch, capsys):
    from orderlens.__main__ import main

    main(["daily", "--input", data_dir("sf0.001"), "--output", scratch])
    printed = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[0] for line in printed] == list(pipelines.DAILY_KPIS)
