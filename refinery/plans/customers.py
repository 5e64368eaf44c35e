"""Customer, product and backlog reports over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.contracts import REVENUE
from refinery.functions.dates import business_days, date_series
from refinery.operators.joins import broadcast_if_small

#: Order lines in a task that counts pairs of products.
LINES_PER_TASK = 500_000


def customers(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer: accounts, order dates, orders, freight and revenue.

    Freight is summed over orders because the fact repeats it on every line.  A customer without lines
    has a revenue of 0."""
    revenue = orders.groupBy("customer_id").agg(F.sum("total_line_extended_price").alias("total_revenue"))
    return (
        headers.groupBy("customer_id")
        .agg(
            F.count_distinct("account_number").alias("accounts"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("freight").alias("total_freight"),
        )
        .join(revenue, "customer_id", "left")
        .withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0).cast(REVENUE)))
    )


def lead_time_by_salesperson(headers: DataFrame) -> DataFrame:
    """Orders and mean lead time per salesperson; orders without one form the NULL group."""
    return headers.groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(business_days(F.col("order_date"), F.col("ship_date"))).alias("avg_lead_time_in_business_days"),
    )


def margin_by_product(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue less standard cost of every published product, 0 for products never sold."""
    sold = orders.groupBy("product_id").agg(F.sum("order_qty").alias("units"), F.sum("total_line_extended_price").alias("revenue"))
    revenue, units = F.coalesce("revenue", F.lit(0).cast(REVENUE)), F.coalesce("units", F.lit(0).cast("long"))
    cost = (units * F.col("standard_cost")).cast(REVENUE)
    return (
        product.select("product_id", "standard_cost")
        .join(sold, "product_id", "left")
        .select("product_id", units.alias("units"), revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).cast(REVENUE).alias("margin"))
    )


def customer_retention_by_month(headers: DataFrame) -> DataFrame:
    """How many customers of each starting month order again in later months.

    A customer's months are gathered in one set, which cannot outgrow the calendar, so the orders
    shuffle once and a customer with many orders sends one small set per task."""
    active = headers.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    cohort = F.array_min("months")
    months = active.select(cohort.alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = months.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer orders in the month they start, so month 0 holds the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


def open_orders_by_day(headers: DataFrame) -> DataFrame:
    """Orders placed but not shipped at the end of each day, for every day of the calendar.

    Each order adds one on its order date and takes one away on its ship date; only the sums per
    day, as many as the calendar has days, are accumulated in order."""
    opened = F.when(F.col("ship_date") > F.col("order_date"), 1).otherwise(0)
    event = lambda day, change, ordered: F.struct(F.col(day).alias("day"), change.alias("change"), F.lit(ordered).alias("ordered"))
    daily = (
        headers.select(F.inline(F.array(event("order_date", opened, True), event("ship_date", -opened, False))))
        .groupBy("day", "ordered")
        .agg(F.sum("change").alias("change"))
    )
    span = daily.agg(F.min(F.when(F.col("ordered"), F.col("day"))).alias("first"), F.max(F.when(~F.col("ordered"), F.col("day"))).alias("last"))
    changes = daily.groupBy("day").agg(F.sum("change").alias("change"))
    days = span.select(F.explode(date_series(F.col("first"), F.col("last"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("open_orders"))


def returns_with_purchase(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with a negative quantity and the customer's last purchase date of that product.

    Purchases shrink to the set of their dates per customer and product before they meet the returns,
    so a popular product of a large customer stays one row no longer than the calendar."""
    dated = headers.select("sales_order_id", "customer_id", "order_date")
    of = lambda quantity: lines.where(quantity).join(dated, "sales_order_id")
    bought = of(F.col("order_qty") > 0).groupBy("customer_id", "product_id").agg(F.collect_set("order_date").alias("dates"))
    earlier = F.filter("dates", lambda day: day <= F.col("order_date"))
    return (
        of(F.col("order_qty") < 0)
        .join(bought, ["customer_id", "product_id"], "left")
        .select("sales_order_detail_id", "customer_id", "product_id", F.col("order_date").alias("returned_on"), F.array_max(earlier).alias("purchased_on"))
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how many orders hold both and the lift over chance.

    Only lines with a quantity above 0 count.  An order's products are a set, and pairs are counted
    on the map side before they shuffle.  Each task takes the orders of about as many lines however many
    there are, so the pairs it counts fit into its memory."""
    sold = lines.where("order_qty > 0").select("sales_order_id", "product_id")
    by_order = sold.repartition(1 + lines.count() // LINES_PER_TASK, "sales_order_id")
    baskets = by_order.groupBy("sales_order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    totals = baskets.agg(F.count(F.lit(1)).cast("double").alias("all_orders"))
    holding = baskets.select(F.explode("products").alias("id")).groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("holding"))
    holding = broadcast_if_small(holding)
    pairs = (
        baskets.select("products", F.posexplode("products").alias("at", "product_id"))
        .select("product_id", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(holding.toDF("product_id", "holding_one"), "product_id")
        .join(holding.toDF("other_product_id", "holding_other"), "other_product_id")
        .join(F.broadcast(totals))
        .select("product_id", "other_product_id", "orders", (F.col("orders") * F.col("all_orders") / (F.col("holding_one") * F.col("holding_other"))).alias("lift"))
    )
