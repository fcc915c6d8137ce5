"""Order export, demand, unmet searches, unlocked promotions, templates and questions, on the stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wholesail.plans import chat_jobs, maintenance_jobs, sales_jobs
from wholesail.session import partitions_for
from wholesail.sources.tables import Tables


def test_exported_orders_balance(spark, sf001):
    orders = sales_jobs.export_orders(spark, sf001).toPandas()
    assert len(orders) and not orders.duplicated(["cart_id", "line_id"]).any()
    totals = orders.groupby("cart_id").agg({"line_total": "sum", "order_total": "first"})
    assert (totals.line_total == totals.order_total).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_recent_mean(spark, data_root, size):
    found = sales_jobs.forecast_demand(spark, os.path.join(data_root, size)).toPandas()
    actual = found.actual.astype(float)
    assert (found.forecast >= 0).all()
    assert ((found.forecast - actual) ** 2).sum() <= 1.2 * ((found.recent_mean - actual) ** 2).sum()


def test_later_sales_change_no_forecast(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    t.invoices.where(F.col("invoiced_at") < F.lit(dt.date(2026, 6, 1))).write.parquet(f"{tmp_path}/invoices.parquet")
    t.invoice_lines.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with_june, without = (sorted((r.company, r.sku, r.forecast) for r in sales_jobs.forecast_demand(spark, folder).collect())
                          for folder in (sf0001, str(tmp_path)))
    assert with_june and [r[:2] for r in with_june] == [r[:2] for r in without]
    assert [r[2] for r in with_june] == pytest.approx([r[2] for r in without])


def test_unlocking_twice_inserts_nothing_more(spark, sf001):
    inserted, after = maintenance_jobs.unlock_promoted(Tables(spark, sf001))
    assert inserted.count() > 0
    assert maintenance_jobs.unlock_promoted(after)[0].count() == 0
    assert after.products.count() == Tables(spark, sf001).unique_products().count()


def test_templates_and_questions_of_the_channel(spark, sf001):
    t = Tables(spark, sf001)
    flat = chat_jobs.flatten_templates(spark, sf001).toPandas()
    active = t.templates.where("active = 1 and coalesce(is_deleted, 0) <> 1")
    assert sorted(flat.template_id) == sorted(r.template_id for r in active.collect())
    filled = flat[flat.body.notna() & (flat.variables.str.len() > 0)]
    assert len(filled) and all(b.count("{{") >= len(v) for b, v in zip(filled.body, filled.variables))
    questions = chat_jobs.load_faq(spark, sf001)
    assert questions.where("question like '%,%' and question not like '\"%'").count() == 0
    assert questions.count() < t.faq_lines.count()


def test_large_tables_are_shuffled_in_more_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    with partitions_for(spark.range(1000), rows_each=10) as parts:
        assert parts == 100
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    with partitions_for(spark.range(1000)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
