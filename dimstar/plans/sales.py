"""Sales reports over the accepted till lines.

Every report starts from the accepted lines (see ``dimstar.plans.cleansing``)
and sums amounts cast to exact cents. Dimensions are joined only when a
report needs one of their attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstar.functions import clean_code, money, month_key, sum_cents, title_words, utc_date, week_key
from dimstar.operators.measures import rates_in_force
from dimstar.operators.ordering import with_latest_event
from dimstar.operators.quality import grain_violations
from dimstar.operators.star import Star, cube, hierarchy_rollup, star_query
from dimstar.plans.cleansing import accepted_lines
from dimstar.session import ensure_utc
from dimstar.sources import Feeds


def _accepted(spark: SparkSession, source_dir: str) -> tuple[Feeds, DataFrame]:
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    return f, accepted_lines(f.pos_lines, f.products, f.stores)


def sales_star(spark: SparkSession, source_dir: str) -> Star:
    """Accepted lines with the product and store attributes reports group by."""
    f, lines = _accepted(spark, source_dir)
    products = f.products.select(
        clean_code("product_code").alias("product_code"),
        title_words("category").alias("category"), "department", "product_name")
    stores = f.stores.select(
        clean_code("store_code").alias("store_code"), title_words("region").alias("region"),
        "country", "state", "time_zone", "currency", "unit_id")
    # A line is reported in its store's currency, whatever the till sent.
    return Star(lines.drop("currency"),
                {"product": (products, ["product_code"]), "store": (stores, ["store_code"])})


def sales_star_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by month name, category and region, largest revenue first."""
    star = sales_star(spark, source_dir)
    return star_query(
        star,
        by=[F.date_format(utc_date("sold_at"), "MMMM").alias("month_name"), "category", "region"],
        measures={"total_units": F.sum("quantity").cast("long"), "total_revenue": sum_cents("amount")},
        dimensions=["product", "store"],
        order_by=[F.desc("total_revenue"), F.asc_nulls_first("month_name"),
                  F.asc_nulls_first("category"), F.asc_nulls_first("region")])


def sales_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue of the transaction fact by category, largest revenue first."""
    star = sales_star(spark, source_dir)
    return star_query(
        star, by=["category"],
        measures={"total_units": F.sum("quantity").cast("long"), "total_revenue": sum_cents("amount")},
        dimensions=["product"],
        order_by=[F.desc("total_revenue"), F.asc_nulls_first("category")])


def sales_basket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per receipt (the degenerate transaction dimension); no dimension join."""
    _, lines = _accepted(spark, source_dir)
    return basket_summary(lines)


def basket_summary(lines: DataFrame) -> DataFrame:
    first_line = F.struct("sold_at", "line_no", "line_id")
    return lines.groupBy("txn_id").agg(
        F.min_by("store_code", first_line).alias("store_code"),
        F.min("sold_at").alias("started_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        sum_cents("amount").alias("basket_amount"))


def sales_weekly_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and receipts per ISO week key and store."""
    _, lines = _accepted(spark, source_dir)
    return lines.groupBy(week_key(utc_date("sold_at")).alias("week_key"), "store_code").agg(
        F.sum("quantity").cast("long").alias("units"),
        sum_cents("amount").alias("revenue"),
        F.countDistinct("txn_id").alias("receipts"))


def sales_olap_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue over all eight grouping sets of year, country and department."""
    star = sales_star(spark, source_dir)
    df = star.joined(["product", "store"]).withColumn("year", F.year(utc_date("sold_at")))
    out = cube(df, ["year", "country", "department"],
               {"total_units": F.sum("quantity").cast("long"), "total_revenue": sum_cents("amount")})
    return out.select("year", "country", "department", "grouping_id", "total_units", "total_revenue")


def sales_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue down country, region, state and store with a subtotal at every level."""
    star = sales_star(spark, source_dir)
    df = star.joined(["store"])
    out = hierarchy_rollup(
        df, ["country", "region", "state", "store_code"],
        {"revenue": sum_cents("amount"), "store_count": F.countDistinct("store_code")},
        level_names=["country", "region", "state", "store"])
    return out.select("level", "country", "region", "state", "store_code", "revenue", "store_count")


def sales_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per store with a running total that restarts each year."""
    _, lines = _accepted(spark, source_dir)
    d = utc_date("sold_at")
    monthly = lines.groupBy("store_code", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        sum_cents("amount").alias("month_revenue"))
    ytd = Window.partitionBy("store_code", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_revenue", F.sum("month_revenue").over(ytd).cast("decimal(18,2)"))


def sales_local_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue by store-local date and hour (IANA zones, daylight saving)."""
    star = sales_star(spark, source_dir)
    df = star.joined(["store"]).withColumn("_local", F.from_utc_timestamp("sold_at", F.col("time_zone")))
    return df.groupBy("store_code", F.to_date("_local").alias("local_date"),
                      F.hour("_local").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("lines"), sum_cents("amount").alias("revenue"))


def top_products_per_store(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each store (ties by product code)."""
    _, lines = _accepted(spark, source_dir)
    revenue = lines.groupBy("store_code", "product_code").agg(sum_cents("amount").alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("store_code").orderBy(F.desc("revenue"), "product_code"))
    return (revenue.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("store_code", "rank", "product_code", "revenue"))


def sales_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """(sale date, store, product) values held by two or more accepted lines."""
    _, lines = _accepted(spark, source_dir)
    # Accepted lines are distinct already: counting distinct ids would hold each of them in memory again.
    lines = lines.where(F.col("line_id").isNotNull()).withColumn("sale_date", utc_date("sold_at"))
    return grain_violations(lines, ["sale_date", "store_code", "product_code"])


def customer_behavior_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and quarter: receipts, revenue, a frequency tag and a spend tag."""
    _, lines = _accepted(spark, source_dir)
    d = utc_date("sold_at")
    per_quarter = (lines.filter(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", F.year(d).alias("year"), F.quarter(d).alias("quarter"))
                   .agg(F.countDistinct("txn_id").alias("receipts"), sum_cents("amount").alias("revenue")))
    frequency = (F.when(F.col("receipts") >= 6, "frequent")
                 .when(F.col("receipts") >= 2, "regular").otherwise("single"))
    spend = (F.when(F.col("revenue") >= 500, "high")
             .when(F.col("revenue") >= 100, "medium").otherwise("low"))
    return per_quarter.select("customer_id", "year", "quarter", "receipts", "revenue",
                              frequency.alias("frequency_tag"), spend.alias("spend_tag"))


def distinct_customers_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loyalty customers per store and month."""
    _, lines = _accepted(spark, source_dir)
    return (lines.filter(F.col("customer_id").isNotNull())
            .groupBy("store_code", month_key(utc_date("sold_at")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
                 F.count(F.lit(1)).alias("exact_lines")))


def basket_value_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of receipt value per store."""
    _, lines = _accepted(spark, source_dir)
    baskets = basket_summary(lines)
    q = F.percentile_approx(F.col("basket_amount").cast("double"), [0.5, 0.9], accuracy)
    return (baskets.groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
            .select("store_code", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def sales_multi_currency(spark: SparkSession, source_dir: str, home: str = "ALD") -> DataFrame:
    """Store revenue per month in local currency and in ``home`` currency at the
    rate in force on each sale date (latest rate on or before it)."""
    star = sales_star(spark, source_dir)
    f = Feeds(spark, source_dir)
    d = utc_date("sold_at")
    daily = (star.joined(["store"])
             .groupBy("store_code", "currency", d.alias("sale_date"))
             .agg(sum_cents("amount").alias("day_revenue")))
    rates = rates_in_force(f.fx_rates, "currency", "rate_date", "rate_to_ald",
                           daily.select("sale_date"), home=home, home_currency_col="currency")
    priced = daily.join(rates, ["currency", "sale_date"], "left").withColumn(
        "rate", F.when(F.col("currency") == home, F.lit(1.0)).otherwise(F.col("rate")))
    return priced.groupBy("store_code", month_key("sale_date").alias("month"), "currency").agg(
        F.sum("day_revenue").cast("decimal(18,2)").alias("local_revenue"),
        F.when(F.count_if(F.col("rate").isNull()) > 0, F.lit(None).cast("double"))
         .otherwise(F.sum(F.col("day_revenue").cast("double") * F.col("rate"))).alias("ald_revenue"))


def sales_gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin by month and category, each sale costed at its product's latest receipt until then.

    A receipt in any store counts, the one with the highest id where several share an instant. Lines sold
    before the first receipt with a cost are counted as ``uncosted_lines`` and left out of the sums.
    """
    from dimstar.plans.inventory import accepted_moves
    f, lines = _accepted(spark, source_dir)
    receipts = accepted_moves(f.stock_moves, f.products, f.stores).where("move_type = 'receipt' and unit_cost is not null")
    sold = lines.select("product_code", "sold_at", "quantity", money("amount").alias("amount"))
    received = receipts.select("product_code", "moved_at", "move_id", money("unit_cost").alias("unit_cost"))
    costed = with_latest_event(sold, received, "product_code", "sold_at", "moved_at", "move_id", ["unit_cost"])
    categories = f.products.select(clean_code("product_code").alias("product_code"), title_words("category").alias("category"))
    has_cost = F.col("unit_cost").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(has_cost, value)), F.lit(0)).cast("decimal(18,2)")
    sums = costed.join(categories, "product_code").groupBy(month_key(utc_date("sold_at")).alias("month"), "category").agg(
        total(F.col("amount")).alias("revenue"), total(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        F.count_if(~has_cost).alias("uncosted_lines"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(18,2)")
    ratio = F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double"))
    return sums.select("month", "category", "revenue", "cost", margin.alias("gross_margin"), ratio.alias("margin_ratio"), "uncosted_lines")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers first seen in a quarter buy again in each later quarter.

    A customer's distinct quarters are gathered in one aggregation; there are no more of them than the
    calendar has, however often the customer buys.
    """
    _, lines = _accepted(spark, source_dir)
    quarter = F.year(utc_date("sold_at")) * 4 + F.quarter(utc_date("sold_at")) - 1
    seen = lines.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(quarter).alias("quarters"))
    first = F.array_min("quarters")
    active = seen.select(first.alias("cohort"), F.explode(F.transform("quarters", lambda q: q - first)).alias("quarters_since"))
    counts = active.groupBy("cohort", "quarters_since").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"), (F.col("cohort") % 4 + 1).cast("int").alias("cohort_quarter"),
        "quarters_since", "customers", (F.col("customers") / size).alias("retention"))


def product_pairs(items: DataFrame, basket: str, product: str, piece: int = 200) -> DataFrame:
    """How many baskets hold each two products, from distinct (``basket``, ``product``) rows.

    Each basket becomes one sorted list, so lines are never joined with lines. Lists longer than ``piece``
    are cut, and every two pieces are paired by a task of their own: a very large basket stalls none.
    """
    baskets = items.groupBy(basket).agg(F.sort_array(F.collect_list(product)).alias("held")).where(F.size("held") > 1)
    pieces = F.transform(F.sequence(F.lit(1), F.size("held"), F.lit(piece)), lambda start: F.slice("held", start, piece))
    left = baskets.select(basket, F.posexplode(pieces).alias("i", "left"), pieces.alias("pieces"))
    both = left.select(basket, "i", "left", F.posexplode(F.slice("pieces", F.col("i") + 1, F.size("pieces"))).alias("j", "right"))
    spread = both.repartition(basket, "i", "j").select(F.explode("left").alias("product_a"), "right")
    pairs = spread.select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("receipts_together"))


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together on one receipt, and how much more often than by chance (``lift``)."""
    _, lines = _accepted(spark, source_dir)
    items = lines.where("quantity > 0").select("txn_id", "product_code").distinct()
    receipts = items.select("txn_id").distinct().count()
    held = items.groupBy("product_code").agg(F.count("*").alias("n"))
    of = lambda side: held.select(F.col("product_code").alias(f"product_{side}"), F.col("n").alias(f"receipts_{side}"))
    pairs = product_pairs(items, "txn_id", "product_code").join(of("a"), "product_a").join(of("b"), "product_b")
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.select("product_a", "product_b", "receipts_together", "receipts_a", "receipts_b",
                        (F.col("receipts_together").cast("double") * receipts / chance).alias("lift"))
