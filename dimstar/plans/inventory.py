"""Inventory jobs: the weekly periodic snapshot built from stock movements,
its dense form, point-in-time and average balances, additivity-aware
rollups, and restatement of weeks changed by late movements."""

from __future__ import annotations

from functools import reduce
from operator import or_

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, money, title_words, utc_date, week_key, week_start
from dimstar.operators.measures import latest_layers
from dimstar.operators.snapshots import (
    average_balance, balance_at, balance_overstatement, densify, next_period_value, rollup_by_additivity,
    running_balance,
)
from dimstar.plans.cleansing import product_codes, store_codes
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

PAIR = ["store_code", "product_code"]
SNAPSHOT_COLUMNS = ["week_key", "store_code", "product_code", "quantity_on_hand", "quantity_on_order",
                    "quantity_sold_wtd", "quantity_received_wtd"]


def accepted_moves(stock_moves: DataFrame, products: DataFrame, stores: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Moves that count: one per move id, known product and store, quantity present; optionally only those before an instant."""
    moves = (stock_moves.filter(F.col("quantity").isNotNull())
             .withColumn("product_code", clean_code("product_code"))
             .withColumn("store_code", clean_code("store_code")))
    if before is not None:
        # Ahead of the de-duplication, so that the scan can skip later moves.
        moves = moves.where(F.col("moved_at") < F.lit(before))
    moves = (moves.join(product_codes(products), "product_code", "left_semi")
             .join(store_codes(stores), "store_code", "left_semi"))
    return moves.dropDuplicates(["move_id"])


def _moves(spark: SparkSession, source_dir: str, before: dt.datetime | None = None) -> tuple[Feeds, DataFrame]:
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    return f, accepted_moves(f.stock_moves, f.products, f.stores, before)


def weekly_moves(moves: DataFrame) -> DataFrame:
    """Per pair and ISO week: net quantity, units received and units sold."""
    d = utc_date("moved_at")
    return moves.groupBy(*PAIR, week_start(d).alias("week_start")).agg(
        F.sum("quantity").cast("long").alias("_net"),
        F.sum(F.when(F.col("move_type") == "receipt", F.col("quantity")).otherwise(0)).cast("long")
         .alias("quantity_received_wtd"),
        (-F.sum(F.when(F.col("move_type") == "sale", F.col("quantity")).otherwise(0))).cast("long")
         .alias("quantity_sold_wtd"))


def snapshot(moves: DataFrame) -> DataFrame:
    """Sparse weekly snapshot: rows only for weeks with a move of the pair."""
    weekly = running_balance(weekly_moves(moves), PAIR, "week_start", "_net", "quantity_on_hand")
    weekly = next_period_value(weekly, PAIR, "week_start", "quantity_received_wtd", "quantity_on_order")
    return weekly.withColumn("week_key", week_key("week_start")).select(*SNAPSHOT_COLUMNS)


def dense_snapshot(moves: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Every pair in every week from its first move week to the last week of any move.

    With ``together``, rows that are equal in these columns lie in one partition, else those of a pair.
    """
    weekly = weekly_moves(moves)
    last = weekly.agg(F.max("week_start").alias("_last"))
    dense = densify(weekly, PAIR, {"quantity_on_hand": "_net"}, ["quantity_sold_wtd", "quantity_received_wtd"],
                    last, together)
    return dense.select("week_key", *PAIR, "quantity_on_hand", "quantity_sold_wtd", "quantity_received_wtd")


def inventory_snapshot_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the weekly snapshot to ``fact_inventory_snapshot``, partitioned by week.

    A week that is loaded again takes the place of its earlier rows.
    """
    _, moves = _moves(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    wh.overwrite_partitions("fact_inventory_snapshot", snapshot(moves), ["week_key"])
    return wh.read("fact_inventory_snapshot").select(*SNAPSHOT_COLUMNS)


def _named(f: Feeds, df: DataFrame) -> DataFrame:
    names = f.products.select(clean_code("product_code").alias("product_code"), "product_name")
    return df.join(names, "product_code")


def inventory_balance_at_week(spark: SparkSession, source_dir: str, week: int = 202625) -> DataFrame:
    """Stock on hand across all stores by product name for one snapshot week."""
    f, moves = _moves(spark, source_dir)
    snap = _named(f, snapshot(moves))
    return balance_at(snap, "week_key", week, ["product_name"], "quantity_on_hand", "total_on_hand")


def inventory_balance_overstatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Naive sum of weekly balances beside the correct closing balance, per product name."""
    f, moves = _moves(spark, source_dir)
    out = balance_overstatement(_named(f, snapshot(moves)), ["product_name"], "week_key", "quantity_on_hand")
    return out.select("product_name", F.col("naive_total").cast("long"),
                      F.col("closing_period").cast("int").alias("closing_week"),
                      F.col("closing_total").cast("long"))


def inventory_snapshot_densify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense weekly snapshot: balances carried forward, flows zero in quiet weeks."""
    _, moves = _moves(spark, source_dir)
    return dense_snapshot(moves)


def stock_balance_as_of(spark: SparkSession, source_dir: str,
                        cutoff: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """On-hand balance of every pair at ``cutoff``, replayed from movements."""
    _, moves = _moves(spark, source_dir, before=cutoff)
    return moves.groupBy(*PAIR).agg(
        F.sum("quantity").cast("long").alias("on_hand"), F.count(F.lit(1)).alias("move_count"),
        F.max("moved_at").alias("last_moved_at"))


def inventory_average_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average weekly stock per product: summed across stores, then averaged over weeks."""
    _, moves = _moves(spark, source_dir)
    out = average_balance(dense_snapshot(moves, ["product_code"]), ["product_code"], "week_key", "quantity_on_hand")
    return out.select("product_code", F.col("periods").alias("weeks"), F.col("avg_balance").alias("avg_on_hand"))


def inventory_additivity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and ISO year rollup: flows summed, balance at period end and averaged."""
    f, moves = _moves(spark, source_dir)
    cats = f.products.select(clean_code("product_code").alias("product_code"), title_words("category").alias("category"))
    # The dense rows are many: they stay where they are, and only the categories move.
    dense = dense_snapshot(moves, ["product_code"]).join(cats.hint("shuffle_hash"), "product_code")
    out = rollup_by_additivity(
        dense, ["category"], "week_key", (F.col("week_key") / 100).cast("int"),
        {"units_sold": "quantity_sold_wtd", "units_received": "quantity_received_wtd"},
        {"on_hand": "quantity_on_hand"})
    return out.select("category", F.col("_bucket").alias("week_year"), F.col("units_sold").cast("long"),
                      F.col("units_received").cast("long"), F.col("closing_on_hand").cast("long"),
                      F.col("avg_on_hand").cast("double"))


def inventory_late_restatement(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Weeks, stores and products whose snapshot changes once late moves are included.

    A move is late when it was loaded at or after the end of its ISO week.
    The on-time snapshot is written partitioned by week; only the affected
    week partitions are then overwritten with the restated rows.
    """
    _, moves = _moves(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    week_end = F.to_timestamp(F.date_add(week_start(utc_date("moved_at")), 7))
    on_time = moves.filter(F.col("loaded_at") < week_end)
    before, after = snapshot(on_time), snapshot(moves)
    measures = ["quantity_on_hand", "quantity_sold_wtd", "quantity_received_wtd"]
    restated_too = [*measures, "quantity_on_order"]
    b = before.select("week_key", *PAIR, *[F.col(m).alias(f"_b_{m}") for m in restated_too], F.lit(True).alias("_in_b"))
    a = after.select("week_key", *PAIR, *[F.col(m).alias(f"_a_{m}") for m in restated_too])
    j = b.join(a, ["week_key", *PAIR], "full_outer")
    changed = lambda columns: reduce(or_, (~F.col(f"_b_{m}").eqNullSafe(F.col(f"_a_{m}")) for m in columns))
    changes = j.filter(changed(measures)).select(
        "week_key", *PAIR,
        F.col("_b_quantity_on_hand").alias("on_hand_before"), F.col("_a_quantity_on_hand").alias("on_hand_after"),
        F.col("_b_quantity_sold_wtd").alias("sold_before"), F.col("_a_quantity_sold_wtd").alias("sold_after"),
        F.col("_b_quantity_received_wtd").alias("received_before"),
        F.col("_a_quantity_received_wtd").alias("received_after"))
    wh.overwrite_partitions("fact_inventory_snapshot", before, ["week_key"])
    # A late receipt also changes what the week before it had on order.
    affected = j.filter(changed(restated_too)).select("week_key").distinct()
    restated = after.join(F.broadcast(affected), "week_key", "left_semi")
    wh.overwrite_partitions("fact_inventory_snapshot", restated, ["week_key"])
    wh.replace("inventory_restatements", changes)
    return wh.read("inventory_restatements").select(
        "week_key", *PAIR, "on_hand_before", "on_hand_after", "sold_before", "sold_after",
        "received_before", "received_after")


def inventory_fifo_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of the stock on hand per product, all stores together, when the oldest units leave first.

    The units left are those received last, each at its own receipt's cost. ``uncosted_units`` are those whose
    receipt has no cost, or that no receipt accounts for; they add no value. Costs are not converted between
    currencies. Products without stock are left out.
    """
    _, moves = _moves(spark, source_dir)
    stock = moves.groupBy("product_code").agg(F.sum("quantity").cast("long").alias("on_hand")).where("on_hand > 0")
    receipts = moves.where("move_type = 'receipt' and quantity > 0").select(
        "product_code", "moved_at", "move_id", "quantity", money("unit_cost").alias("unit_cost"))
    layers = latest_layers(receipts, stock, "product_code", ["moved_at", "move_id"], "quantity", "on_hand", "units")
    values = layers.where("units > 0").groupBy("product_code").agg(
        F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("units"))).alias("costed"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("value"), F.min("moved_at").alias("oldest_receipt_at"))
    return stock.join(values, "product_code", "left").select(
        "product_code", "on_hand", (F.col("on_hand") - F.coalesce("costed", F.lit(0))).alias("uncosted_units"),
        F.coalesce("value", F.lit(0)).cast("decimal(18,2)").alias("stock_value"), "oldest_receipt_at")


def store_sales_vs_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """For how many weeks the stock on hand lasts at each store's and product's average weekly sales.

    The balance is that of the latest week, sales are averaged over all weeks since the first move. There is
    no cover where nothing was sold.
    """
    _, moves = _moves(spark, source_dir)
    pairs = dense_snapshot(moves).groupBy("store_code", "product_code").agg(
        F.max_by("quantity_on_hand", "week_key").alias("on_hand"), F.count("*").alias("weeks"),
        F.sum("quantity_sold_wtd").alias("units_sold"))
    cover = F.col("on_hand").cast("double") * F.col("weeks") / F.col("units_sold")
    return pairs.select("store_code", "product_code", "on_hand", "weeks", "units_sold",
                        (F.col("units_sold") / F.col("weeks")).alias("avg_weekly_units"),
                        F.when(F.col("units_sold") > 0, cover).alias("weeks_of_cover"))
