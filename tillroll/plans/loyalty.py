"""Loyalty: a restaurant chain's orders, loyalty members, points and customer scores.

Functions take DataFrames in the chain's shapes:

* ``lines``: one row per order line with ``customer_id, order_id,
  order_date, product_name, category, quantity, price`` (and ``cost`` for
  margins); spend is ``quantity * price``.
* ``orders``: ``customer_id, order_id, order_date`` (``store_id`` where a
  query needs it); orders without lines still count as visits.
* ``members``: ``customer_id, join_date`` (``tier`` where needed).  An order
  on the join date is a member order.

Money is turned into decimals before it is multiplied, so every sum is
exact and rounding is half away from zero.  Per-customer steps are windows
on ``customer_id``; customer scores use distributed tiles, never a window
over all customers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, unscaled
from tillroll.operators.customers import cohort_retention, quantile_tiles
from tillroll.operators.metrics import exact_ratio_sum, top_per_group
from tillroll.operators.temporal import nearest_event, period_growth

MONEY = "decimal(18,2)"
QTY = "decimal(18,4)"
BONUS_CATEGORY = "PROMO"
POINTS_PER_UNIT = 10
PROMO_DAYS = 7


def spend(lines: DataFrame) -> Column:
    return F.col("quantity").cast(QTY) * F.col("price").cast(MONEY)


def _money(col) -> Column:
    """A decimal amount rounded half away from zero to 2 places, as a double."""
    return F.round(col, 2).cast("double")


def customer_spend(lines: DataFrame, orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Total spend and distinct visit days per customer with lines, and their ``first_name`` if ``customers`` are given."""
    spent = lines.groupBy("customer_id").agg(_money(F.sum(spend(lines))).alias("total_spent"))
    days = orders.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited"))
    report = spent.join(days, "customer_id", "left").fillna(0, ["days_visited"])
    return report if customers is None else report.join(customers.select("customer_id", "first_name"), "customer_id", "left")


def favourite_items(lines: DataFrame) -> DataFrame:
    """Each customer's most-bought products by units, ties kept."""
    per = lines.groupBy("customer_id", "product_name").agg(F.sum("quantity").cast("double").alias("qty"))
    return top_per_group(per, ["customer_id"], [F.col("qty").desc()], 1, ties=True)


def top_items(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units over all customers, numbered from 1; ties go to the first name."""
    totals = lines.groupBy("product_name").agg(F.sum("quantity").cast("double").alias("total_quantity"))
    best = totals.orderBy(F.desc("total_quantity"), "product_name").limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("total_quantity"), "product_name"))
    return best.select(place.alias("position"), "product_name", "total_quantity")


def pre_join_spend(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Units and spend of each member on days before the one they joined on."""
    before = lines.join(members.select("customer_id", "join_date"), "customer_id").filter("order_date < join_date")
    return before.groupBy("customer_id").agg(F.sum("quantity").cast("double").alias("total_items"),
                                             F.sum(spend(before)).cast("double").alias("total_spent"))


def first_order_items(lines: DataFrame) -> DataFrame:
    """Distinct products of each customer's first order with lines, by (date, order id)."""
    first = lines.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id")).alias("_f"))
    return (lines.join(first, "customer_id")
            .filter((F.col("order_date") == F.col("_f.order_date")) & (F.col("order_id") == F.col("_f.order_id")))
            .select("customer_id", "product_name", F.col("order_date").alias("first_order_date")).distinct())


def member_join_orders(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Products bought on the first order day on or after joining, and the last day before it.

    All orders of that day count, so same-day orders tie.
    """
    picked = [nearest_event(lines, members, "customer_id", "order_date", "join_date", d)
              .select("customer_id", F.lit(d).alias("direction"), "product_name", "order_date")
              for d in ("after", "before")]
    return picked[0].unionByName(picked[1]).distinct()


RULES = "rule_id bigint, category string, first_days int, multiplier int, start_date date, end_date date"


def line_points(lines: DataFrame, rules: DataFrame, rate: int = POINTS_PER_UNIT) -> DataFrame:
    """Add ``points``: ``rate`` per unit of spend, times the highest multiplier of the rules that apply to the line.

    A rule applies to lines of its ``category`` (NULL: all) ordered from ``start_date`` to ``end_date`` (both included, NULL: open)
    and, with ``first_days``, on one of that many days from ``join_date`` on.  Rules never stack.  They are written by hand,
    so they are few, and go with every line as one list.
    """
    applied = rules.agg(F.collect_list(F.struct("category", "first_days", "multiplier", "start_date", "end_date")).alias("_rules"))

    def fits(rule: Column) -> Column:
        day = F.col("order_date")
        since = F.datediff(day, "join_date")
        return ((rule["category"].isNull() | rule["category"].eqNullSafe(F.col("category")))
                & (rule["start_date"].isNull() | (day >= rule["start_date"])) & (rule["end_date"].isNull() | (day <= rule["end_date"]))
                & (rule["first_days"].isNull() | F.coalesce((since >= 0) & (since < rule["first_days"]), F.lit(False))))

    best = F.array_max(F.transform(F.filter("_rules", fits), lambda r: r["multiplier"]))
    joined = lines.crossJoin(F.broadcast(applied))
    return joined.withColumn("points", spend(lines) * rate * F.coalesce(best, F.lit(1))).drop("_rules")


def points(lines: DataFrame, members: DataFrame, promo_end: dt.date) -> DataFrame:
    """Loyalty points: ten per unit of spend, doubled for the bonus category.

    Scope ``all`` covers every customer.  Scope ``member_promo`` covers
    members' lines from joining to ``promo_end``: everything doubles in the
    first week after joining, the bonus category doubles otherwise, and the
    two never stack.
    """
    bonus, first_week = (1, BONUS_CATEGORY, None, 2, None, None), (2, None, PROMO_DAYS, 2, None, None)
    spark = lines.sparkSession

    def total(earned: DataFrame, scope: str) -> DataFrame:
        summed = earned.groupBy("customer_id").agg(_money(F.sum("points")).alias("total_points"))
        return summed.select(F.lit(scope).alias("scope"), "customer_id", "total_points")

    everyone = line_points(lines.withColumn("join_date", F.lit(None).cast("date")), spark.createDataFrame([bonus], RULES))
    ml = lines.join(members.select("customer_id", "join_date"), "customer_id").filter(
        (F.col("order_date") >= F.col("join_date")) & (F.col("order_date") <= F.lit(promo_end)))
    return total(everyone, "all").unionByName(total(line_points(ml, spark.createDataFrame([bonus, first_week], RULES)), "member_promo"))


def points_statement(lines: DataFrame, members: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly spend and points of every member from joining on, and the points gathered so far."""
    own = lines.filter("quantity > 0").join(members.select("customer_id", "join_date"), "customer_id").filter("order_date >= join_date")
    earned = line_points(own, rules)
    monthly = earned.groupBy("customer_id", F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum(spend(earned)).alias("spend"), F.sum("points").alias("points"))
    upto = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("customer_id", "month_start", F.col("spend").cast("double"), F.col("points").cast("double"),
                          F.sum("points").over(upto).cast("double").alias("points_total"))


def category_margin(lines: DataFrame) -> DataFrame:
    """Revenue, gross profit and margin per category; lines without a cost are left out."""
    costed = lines.filter(F.col("cost").isNotNull())
    q = F.col("quantity").cast(QTY)
    revenue = F.sum(q * F.col("price").cast(MONEY))
    profit = F.sum(q * (F.col("price").cast(MONEY) - F.col("cost").cast("decimal(18,6)")))
    per = costed.groupBy("category").agg(revenue.alias("_r"), profit.alias("_p"))
    return per.select("category", _money(F.col("_r")).alias("revenue"), _money(F.col("_p")).alias("gross_profit"),
                      ratio(unscaled("_p", 10), unscaled("_r", 10), 2, percent=True).alias("gross_margin_pct"))


def store_revenue(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per store (``stores``: ``order_id, store_name``)."""
    joined = lines.join(stores, "order_id")
    per = joined.groupBy("store_name").agg(F.count_distinct("order_id").alias("total_orders"),
                                           F.sum(spend(joined)).alias("_r"))
    return per.select("store_name", "total_orders", _money(F.col("_r")).alias("total_revenue"),
                      ratio(unscaled("_r", 6), "total_orders", 2, num_scale=6).alias("avg_order_value"))


def _is_member_order(join_date: Column) -> Column:
    return join_date.isNotNull() & (F.col("order_date") >= join_date)


def member_order_rank(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Every order flagged Y/N for membership at the time, member orders ranked per customer.

    A member order's rank (equal dates share it, gaps follow) is one plus the
    customer's member orders on earlier dates, so it is computed from one
    count per customer and day: a customer with a large share of all orders
    never has its orders ranked in one task.
    """
    o = orders.join(members.select("customer_id", "join_date"), "customer_id", "left")
    flagged = o.withColumn("_member", _is_member_order(F.col("join_date")))
    days = (flagged.filter("_member").groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    ranks = days.select("customer_id", "order_date",
                        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).cast("int").alias("_rank"))
    return (flagged.join(ranks, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_id", "order_date",
                    F.when(F.col("_member"), "Y").otherwise("N").alias("is_member_order"),
                    F.when(F.col("_member"), F.col("_rank")).alias("member_order_rank")))


def rolling_store_orders(orders: DataFrame, days: int = 30) -> DataFrame:
    """Orders per store and day with a trailing ``days``-day total, on days with orders."""
    daily = orders.groupBy("store_id", "order_date").agg(F.count(F.lit(1)).alias("orders_that_day"))
    w = Window.partitionBy("store_id").orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_30day_orders", F.sum("orders_that_day").over(w))


def pre_post_membership(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Members' ordering before against after joining.

    ``avg_order_value`` is the mean over customers of each customer's spend
    per order in the period.
    """
    ml = lines.join(members.select("customer_id", "join_date"), "customer_id")
    period = F.when(F.col("order_date") >= F.col("join_date"), "post_membership").otherwise("pre_membership")
    per_customer = ml.groupBy(period.alias("period"), "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"), unscaled(F.sum(spend(ml)), 6).alias("_spend"))
    counts = per_customer.groupBy("period").agg(
        F.count(F.lit(1)).alias("num_customers"),
        ratio(F.sum("_orders"), F.count(F.lit(1)), 2).alias("avg_orders_per_customer"))
    values = exact_ratio_sum(per_customer, ["period"], "_spend", "_orders", "avg_order_value", 2,
                             num_scale=6, mean=True)
    return counts.join(values, "period")


def cohort_retention_report(orders: DataFrame) -> DataFrame:
    """Monthly cohort retention from order dates."""
    active = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    cohorts = cohort_retention(active, "customer_id", "order_date")
    return cohorts.select("cohort_month", "month_number", "active_customers", "cohort_total",
                          ratio("active_customers", "cohort_total", 1, percent=True).alias("retention_pct"))


def rfm_segments(lines: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary quartile scores with a segment label per customer.

    Tile 4 is best: recency is ordered descending, frequency and monetary
    ascending, ties by customer id.
    """
    known = lines.join(customers.select("customer_id", "first_name"), "customer_id")
    per = known.groupBy("customer_id", "first_name").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        _money(F.sum(spend(known))).alias("monetary"))
    scored = quantile_tiles(per, [F.col("recency_days").desc(), F.col("customer_id").asc()], 4, "r")
    scored = quantile_tiles(scored, [F.col("frequency").asc(), F.col("customer_id").asc()], 4, "f")
    scored = quantile_tiles(scored, [F.col("monetary").asc(), F.col("customer_id").asc()], 4, "m")
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    segment = (F.when((r >= 3) & (f >= 3) & (m >= 3), "Champion")
               .when((r <= 2) & (f >= 3), "At Risk")
               .when((f <= 2) & (m <= 2), "Low Value").otherwise("Regular"))
    return scored.select("customer_id", "first_name", F.col("recency_days").cast("int"), "frequency", "monetary",
                         segment.alias("rfm_segment"))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Revenue per month and growth against the previous month with revenue.

    The growth window runs over one row per month, so its single partition is small.
    """
    per = lines.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(F.sum(spend(lines)).alias("_r"))
    grown = period_growth(per, "month_start", "_r")
    return grown.select("month_start", _money(F.col("_r")).alias("revenue"),
                        ratio(unscaled("_r_change", 6), unscaled("prev__r", 6), 1, percent=True)
                        .alias("mom_growth_pct"))


def tier_revenue(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Revenue and customers per loyalty tier; customers without a membership form 'Not a Member'."""
    per_customer = lines.groupBy("customer_id").agg(F.sum(spend(lines)).alias("_r"))
    tagged = per_customer.join(members.select("customer_id", "tier"), "customer_id", "left") \
        .withColumn("tier", F.coalesce("tier", F.lit("Not a Member")))
    per = tagged.groupBy("tier").agg(F.count(F.lit(1)).alias("num_customers"), F.sum("_r").alias("_r"))
    return per.select("tier", "num_customers", _money(F.col("_r")).alias("total_revenue"),
                      ratio(unscaled("_r", 6), "num_customers", 2, num_scale=6).alias("avg_revenue_per_customer"))


def order_lines_view(lines: DataFrame, stores: DataFrame, members: DataFrame) -> DataFrame:
    """Flat order-line view with store, product, line total and membership at order time."""
    joined = (lines.join(stores, "order_id")
              .join(members.select("customer_id", "join_date"), "customer_id", "left"))
    return joined.select(
        "customer_id", "order_id", "order_date", "store_name", "product_name", "category",
        F.col("quantity").cast("double").alias("quantity"), F.col("price").cast("double").alias("price"),
        _money(spend(joined)).alias("line_total"),
        _is_member_order(F.col("join_date")).alias("member_at_time_of_order"))
