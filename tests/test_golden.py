"""Small star schemas with known results: teaching rows of a coffee retailer,
not invented for this test, and what the modelling rules give for them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dimstar.functions import date_key, money, week_key
from dimstar.operators.dimensions import build_dimension, date_dimension
from dimstar.operators.factless import factless_fact, zero_activity
from dimstar.operators.keys import resolve_keys
from dimstar.operators.merge import When, merge
from dimstar.operators.snapshots import balance_at, balance_overstatement
from dimstar.operators.star import Star, star_query


def _dims(spark):
    products = spark.createDataFrame(
        [("P001", "Espresso Beans 1kg", "Coffee"), ("P002", "Oat Milk 1L", "Dairy Alt"),
         ("P003", "Ceramic Mug", "Merchandise")], "product_code string, product_name string, category string")
    stores = spark.createDataFrame([("S01", "Prairies"), ("S02", "Prairies")], "store_code string, region string")
    return (build_dimension(products, "product_code", ["product_name", "category"], "product_key"),
            build_dimension(stores, "store_code", ["region"], "store_key"))


def _fact(spark, rows, dp, ds):
    raw = spark.createDataFrame(rows, "day string, product_code string, store_code string, qty int, amount double")
    raw = raw.withColumn("date_key", date_key(F.to_date("day"))).withColumn("sales_amount", money("amount"))
    raw = resolve_keys(raw, dp, "product_code", "product_key")
    return resolve_keys(raw, ds, "store_code", "store_key")


def test_star_join_rollup_and_category_rollup(spark):
    dp, ds = _dims(spark)
    dd = date_dimension(spark, "2026-06-17", "2026-06-19")
    fact = _fact(spark, [("2026-06-17", "P001", "S01", 12, 215.88), ("2026-06-17", "P002", "S01", 8, 39.92),
                         ("2026-06-18", "P003", "S02", 3, 44.97), ("2026-06-19", "P001", "S02", 20, 359.80)], dp, ds)
    star = Star(fact, {"date": (dd, ["date_key"]), "product": (dp, ["product_key"]), "store": (ds, ["store_key"])})
    out = star_query(star, ["month_name", "category", "region"],
                     {"units": F.sum("qty"), "revenue": F.sum("sales_amount")},
                     dimensions=["date", "product", "store"], order_by=[F.desc("revenue")]).collect()
    assert [tuple(r) for r in out] == [("June", "Coffee", "Prairies", 32, Decimal("575.68")),
                                       ("June", "Merchandise", "Prairies", 3, Decimal("44.97")),
                                       ("June", "Dairy Alt", "Prairies", 8, Decimal("39.92"))]
    tx = _fact(spark, [("2026-06-17", "P001", "S01", 12, 215.88), ("2026-06-17", "P002", "S01", 8, 39.92),
                       ("2026-06-18", "P001", "S02", 5, 89.95), ("2026-06-19", "P003", "S02", 3, 44.97)], dp, ds)
    by_cat = star_query(Star(tx, {"product": (dp, ["product_key"])}), ["category"],
                        {"units": F.sum("qty"), "revenue": F.sum("sales_amount")},
                        dimensions=["product"], order_by=[F.desc("revenue")]).collect()
    assert [tuple(r) for r in by_cat] == [("Coffee", 17, Decimal("305.83")), ("Merchandise", 3, Decimal("44.97")),
                                          ("Dairy Alt", 8, Decimal("39.92"))]


def test_balance_point_in_time_and_overstatement(spark):
    dp, _ = _dims(spark)
    snap = spark.createDataFrame(
        [(202625, "P001", "S01", 120), (202625, "P002", "S01", 45), (202625, "P001", "S02", 80),
         (202626, "P001", "S01", 108), (202626, "P002", "S01", 137), (202626, "P001", "S02", 75)],
        "week_key int, product_code string, store_code string, on_hand int").join(dp, "product_code")
    at = {r[0]: r[1] for r in balance_at(snap, "week_key", 202626, ["product_name"], "on_hand", "t").collect()}
    assert at == {"Espresso Beans 1kg": 183, "Oat Milk 1L": 137}
    over = {r["product_name"]: (r["naive_total"], r["closing_total"])
            for r in balance_overstatement(snap, ["product_name"], "week_key", "on_hand").collect()}
    assert over == {"Espresso Beans 1kg": (383, 183), "Oat Milk 1L": (182, 137)}


def test_accumulating_snapshot_merges(spark):
    orders = spark.createDataFrame(
        [("ORD-001", 20260617, None, None, None, None, "ordered"),
         ("ORD-002", 20260617, None, None, None, None, "ordered")],
        "order_id string, date_ordered_key int, date_paid_key int, date_shipped_key int, "
        "days_to_payment int, days_to_ship int, status string")
    paid = spark.createDataFrame([("ORD-001", 20260618, 1)], "order_id string, key int, lag int")
    orders = merge(orders, paid, ["order_id"], [When(
        {"date_paid_key": F.col("src_key"), "days_to_payment": F.col("src_lag"), "status": F.lit("paid")})])
    second = spark.createDataFrame([("ORD-001", "shipped", 20260620, 3), ("ORD-002", "paid", 20260619, 2)],
                                   "order_id string, milestone string, key int, lag int")
    orders = merge(orders, second, ["order_id"], [
        When({"date_shipped_key": F.col("src_key"), "days_to_ship": F.col("src_lag"), "status": F.lit("shipped")},
             F.col("src_milestone") == "shipped"),
        When({"date_paid_key": F.col("src_key"), "days_to_payment": F.col("src_lag"), "status": F.lit("paid")},
             F.col("src_milestone") == "paid"),
    ])
    got = sorted(tuple(r) for r in orders.collect())
    assert got == [("ORD-001", 20260617, 20260618, 20260620, 1, 3, "shipped"),
                   ("ORD-002", 20260617, 20260619, None, 2, None, "paid")]


def test_factless_count_and_zero_sales(spark):
    scans = spark.createDataFrame([(20260617, 2001, 301), (20260617, 2002, 301), (20260618, 2001, 302),
                                   (20260617, 2001, 301)], "date_key int, student int, class int")
    fact = factless_fact(scans, ["date_key", "student", "class"])
    per_class = fact.filter("date_key = 20260617").groupBy("class").count().collect()
    assert [tuple(r) for r in per_class] == [(301, 2)]
    coverage = spark.createDataFrame([(20260617, "P001"), (20260617, "P002"), (20260617, "P003")],
                                     "date_key int, product_code string")
    sales = spark.createDataFrame([(20260617, "P001", Decimal("215.88")), (20260617, "P002", Decimal("39.92")),
                                   (20260617, "P002", Decimal("-39.92")), (20260617, "P001", Decimal("1.00"))],
                                  "date_key int, product_code string, amount decimal(10,2)")
    zero = zero_activity(coverage, sales, ["date_key", "product_code"], "amount", "sales")
    assert sorted(r["product_code"] for r in zero.collect()) == ["P002", "P003"]


def test_week_key_edges(spark):
    df = spark.createDataFrame([("2024-12-30",), ("1999-01-01",), ("2026-06-17",)], "d string")
    keys = [r[0] for r in df.select(week_key(F.to_date("d"))).collect()]
    assert keys == [202501, 199853, 202625]
