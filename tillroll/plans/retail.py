"""Retail: a sportswear shop's till transactions.

Inputs are ``basket_lines`` (one row per product line of a transaction, no
key, repeated rows count) and ``product_details`` (the catalogue).  Money is
summed exactly: a line's discount and net amounts are whole numbers of
hundredths (``operators.metrics.line_amounts``), and every ratio is rounded
half away from zero by ``functions.numeric.ratio``.

The catalogue joins are plain equi-joins: Spark broadcasts the catalogue
when its scan statistics show it is small (it is a fixed 36-row table) and
falls back to a sort-merge join otherwise, so a hot product never lands in
one reduce task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, scaled_to_double, sql_ratio
from tillroll.operators import baskets, quality
from tillroll.operators.metrics import line_amounts, percentiles, top_n, top_per_group
from tillroll.operators.sketches import approx_distinct
from tillroll.operators.trees import ancestors, flatten_tree
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import input_version

LINE_COLUMNS = ["prod_id", "qty", "price", "discount", "member", "txn_id", "start_txn_time"]
REPORT_START = dt.date(2021, 1, 1)
REPORT_END = dt.date(2021, 1, 31)


def _lines(t: Tables) -> DataFrame:
    return line_amounts(t.basket_lines)


def _joined(t: Tables) -> DataFrame:
    """Lines with their catalogue entry; lines of unknown products drop out."""
    products = t.product_details.select("product_id", "product_name", "segment_name",
                                        "category_name", "style_name")
    return _lines(t).join(products, F.col("prod_id") == F.col("product_id"), "inner")


def _money(col: str) -> F.Column:
    """A sum of hundredths as a double with two places."""
    return scaled_to_double(F.col(col), 2)


def _in_period(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines whose transaction date lies in ``[start, end]``, both days included."""
    lo = F.lit(dt.datetime.combine(start, dt.time()))
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    return df.filter((F.col("start_txn_time") >= lo.cast("timestamp_ntz"))
                     & (F.col("start_txn_time") < hi.cast("timestamp_ntz")))


def _per_transaction(lines: DataFrame) -> DataFrame:
    """One row per transaction: member flag, net and discount hundredths, distinct products."""
    return (lines.filter(F.col("txn_id").isNotNull())
                 .groupBy("txn_id")
                 .agg(F.coalesce(F.bool_or("member"), F.lit(False)).alias("is_member"),
                      F.sum("net_h").alias("net_h"),
                      F.sum("discount_h").alias("discount_h"),
                      F.count_distinct("prod_id").alias("products")))


# --- headline totals -------------------------------------------------------

def overview(spark: SparkSession, root: str) -> DataFrame:
    """Units, gross revenue, discounts and distinct transactions over all lines."""
    lines = _lines(Tables(spark, root))
    return lines.agg(
        F.sum("qty").cast("long").alias("total_quantity_sold"),
        F.sum("gross").cast("long").alias("total_gross_revenue"),
        _money_sum("discount_h").alias("total_discount_amount"),
        F.count_distinct("txn_id").alias("unique_transactions"))


def _money_sum(col: str) -> F.Column:
    return scaled_to_double(F.coalesce(F.sum(col), F.lit(0)), 2)


def txn_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean distinct products and mean discount per transaction."""
    txns = _per_transaction(_lines(Tables(spark, root)))
    return txns.agg(
        ratio(F.sum("products"), F.count(F.lit(1)), 2).alias("avg_unique_products_per_txn"),
        ratio(F.sum("discount_h"), F.count(F.lit(1)), 2, num_scale=2).alias("avg_discount_per_txn"))


def txn_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Continuous quartiles of net revenue per transaction."""
    txns = _per_transaction(_lines(Tables(spark, root))).withColumn("net", _money("net_h"))
    return percentiles(txns, "net", [0.25, 0.5, 0.75], ["p25_revenue", "p50_revenue", "p75_revenue"])


def _member_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("Member", True), ("Non-Member", False)], "customer_type string, is_member boolean")


def member_split(spark: SparkSession, root: str) -> DataFrame:
    """Share of member transactions and mean net revenue per member type."""
    txns = _per_transaction(_lines(Tables(spark, root)))
    per_type = txns.groupBy("is_member").agg(F.count(F.lit(1)).alias("transactions"),
                                             F.sum("net_h").alias("net_h"))
    total = txns.agg(F.count(F.lit(1)).alias("all_txns"))
    return (_member_types(spark).join(per_type, "is_member", "left")
            .crossJoin(F.broadcast(total))
            .select("customer_type",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    ratio(F.coalesce("transactions", F.lit(0)), "all_txns", 2, percent=True).alias("pct_of_transactions"),
                    ratio("net_h", "transactions", 2, num_scale=2).alias("avg_net_revenue")))


# --- products, segments, categories ---------------------------------------

def _per_product(t: Tables) -> DataFrame:
    return (_joined(t).groupBy("product_id", "product_name", "segment_name", "category_name")
            .agg(F.sum("qty").cast("long").alias("total_qty"),
                 F.sum("gross").cast("long").alias("gross"),
                 F.sum("net_h").alias("net_h"),
                 F.sum("discount_h").alias("discount_h")))


def top_products(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest gross revenue, ties by name."""
    per_product = _per_product(Tables(spark, root))
    return top_n(per_product, n, [F.col("gross").desc(), F.col("product_name").asc()]) \
        .select("product_name", F.col("gross").alias("gross_revenue"))


def _totals_by(per_product: DataFrame, level: str) -> DataFrame:
    return (per_product.groupBy(level)
            .agg(F.sum("total_qty").cast("long").alias("total_qty"),
                 _money_sum("net_h").alias("net_revenue"),
                 _money_sum("discount_h").alias("total_discount")))


def segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units, net revenue and discount per segment."""
    return _totals_by(_per_product(Tables(spark, root)), "segment_name")


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units, net revenue and discount per category."""
    return _totals_by(_per_product(Tables(spark, root)), "category_name")


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling products by units within each segment and each category, ties kept."""
    per_product = _per_product(Tables(spark, root))
    out = []
    for level, col in (("segment", "segment_name"), ("category", "category_name")):
        best = top_per_group(per_product, [col], [F.col("total_qty").desc()], 1, ties=True)
        out.append(best.select(F.lit(level).alias("level"), F.col(col).alias("group_name"),
                               "product_name", "total_qty"))
    return out[0].unionByName(out[1])


def revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its segment, segment's of its category, category's of all revenue.

    One scan: lines are left-joined to the catalogue and summed per product,
    unmatched lines forming a NULL product whose net still counts toward the
    grand total.
    """
    t = Tables(spark, root)
    products = t.product_details.select("product_id", "product_name", "segment_name", "category_name")
    per_product = (_lines(t).join(products, F.col("prod_id") == F.col("product_id"), "left")
                   .groupBy("product_id", "product_name", "segment_name", "category_name")
                   .agg(F.sum("net_h").alias("net_h")))
    known = per_product.filter(F.col("product_id").isNotNull())
    grand = per_product.agg(F.sum("net_h").alias("parent_h"))
    seg = Window.partitionBy("segment_name")
    cat = Window.partitionBy("category_name")
    product_rows = known.select(
        F.lit("product").alias("level"), F.col("segment_name").alias("parent"),
        F.col("product_name").alias("name"), "net_h",
        F.sum("net_h").over(seg).alias("parent_h"))
    segments = known.groupBy("category_name", "segment_name").agg(F.sum("net_h").alias("net_h"))
    segment_rows = segments.select(
        F.lit("segment").alias("level"), F.col("category_name").alias("parent"),
        F.col("segment_name").alias("name"), "net_h",
        F.sum("net_h").over(cat).alias("parent_h"))
    category_rows = (known.groupBy("category_name").agg(F.sum("net_h").alias("net_h"))
                     .crossJoin(F.broadcast(grand))
                     .select(F.lit("category").alias("level"), F.lit(None).cast("string").alias("parent"),
                             F.col("category_name").alias("name"), "net_h", "parent_h"))
    rows = product_rows.unionByName(segment_rows).unionByName(category_rows)
    return rows.select("level", "parent", "name", _money("net_h").alias("revenue"),
                       ratio("net_h", "parent_h", 2, percent=True).alias("pct_of_parent"))


def penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all transactions that contain each catalogue product."""
    t = Tables(spark, root)
    pen = baskets.penetration(t.basket_lines, "txn_id", "prod_id")
    products = t.product_details.select("product_id", "product_name")
    return (pen.join(products, F.col("prod_id") == F.col("product_id"))
            .select("product_name", F.col("baskets_with_item").alias("txns_with_product"),
                    ratio("baskets_with_item", "all_baskets", 2, percent=True).alias("penetration_pct")))


def top_triple(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent combination of three different products, counted over line triples."""
    named = _joined(Tables(spark, root)).select("txn_id", F.struct("product_name", "prod_id").alias("product"))
    names = [F.col("items")[k]["product_name"].alias(f"product_{k + 1}") for k in range(3)]
    triples = baskets.item_combinations(named, "txn_id", "product", 3).groupBy(*names).agg(F.sum("combos").alias("combo_count"))
    return top_n(triples, 1, [F.col("combo_count").desc(), "product_1", "product_2", "product_3"])


def pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Co-purchase counts of every ordered product pair, with support and confidence."""
    lines = Tables(spark, root).basket_lines
    pairs = baskets.ordered_pairs(lines, "txn_id", "prod_id")
    pen = baskets.penetration(lines, "txn_id", "prod_id")
    return (pairs.join(pen.withColumnRenamed("prod_id", "item_a"), "item_a")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    F.col("together").alias("together_txns"),
                    ratio("together", "all_baskets", 4, percent=True).alias("support_pct"),
                    ratio("together", "baskets_with_item", 4, percent=True).alias("confidence_pct")))


def frequent_itemsets(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_share`` of transactions (FP-growth)."""
    lines = Tables(spark, root).basket_lines
    sets = baskets.frequent_itemsets(lines, "txn_id", "prod_id", min_share)
    return sets.select("items", "size", F.col("support").alias("support_txns"))


def basket_size_mix(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, their share and their net revenue by basket size (distinct products per transaction)."""
    txns = _per_transaction(_lines(Tables(spark, root)))
    per = txns.groupBy(F.col("products").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("net_h").alias("net_h"))
    total = txns.agg(F.count(F.lit(1)).alias("all_txns"))
    return (per.crossJoin(F.broadcast(total))
            .select(F.col("basket_size").cast("long"), "transactions",
                    ratio("transactions", "all_txns", 2, percent=True).alias("pct_of_transactions"),
                    _money("net_h").alias("net_revenue"),
                    ratio("net_h", "transactions", 2, num_scale=2).alias("avg_net_revenue")))


# --- monthly report ----------------------------------------------------------

def month_summary(spark: SparkSession, root: str, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Headline totals of one reporting period."""
    lines = _in_period(_lines(Tables(spark, root)), start, end)
    return lines.agg(
        F.lit("High Level").alias("report_section"),
        F.sum("qty").cast("long").alias("total_qty"),
        F.sum("gross").cast("long").alias("gross_revenue"),
        _money_sum("net_h").alias("net_revenue"),
        _money_sum("discount_h").alias("total_discounts"),
        F.count_distinct("txn_id").alias("unique_transactions"))


def month_products(spark: SparkSession, root: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Per-product totals of one reporting period."""
    t = Tables(spark, root)
    products = t.product_details.select("product_id", "product_name", "segment_name", "category_name")
    lines = _in_period(_lines(t), start, end).join(products, F.col("prod_id") == F.col("product_id"))
    return (lines.groupBy("product_id", "product_name", "segment_name", "category_name")
            .agg(F.sum("qty").cast("long").alias("total_qty"),
                 F.sum("gross").cast("long").alias("gross_revenue"),
                 _money_sum("net_h").alias("net_revenue"),
                 _money_sum("discount_h").alias("total_discount"))
            .drop("product_id"))


def month_members(spark: SparkSession, root: str, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Member against non-member transactions in one reporting period."""
    txns = _per_transaction(_in_period(_lines(Tables(spark, root)), start, end))
    per_type = txns.groupBy("is_member").agg(F.count(F.lit(1)).alias("transactions"),
                                             F.sum("net_h").alias("net_h"))
    return (_member_types(spark).join(per_type, "is_member", "left")
            .select("customer_type",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    ratio("net_h", "transactions", 2, num_scale=2).alias("avg_revenue_per_txn"),
                    F.when(F.col("net_h").isNotNull(), _money("net_h")).alias("total_revenue")))


# --- trends --------------------------------------------------------------------

def daily_revenue_rolling(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily net revenue with a trailing ``days``-calendar-day total.

    The window runs over one row per day, so its single ordered partition
    holds only as many rows as there are calendar days.
    """
    lines = _lines(Tables(spark, root)).withColumn("sale_date", F.to_date("start_txn_time"))
    daily = (lines.filter(F.col("sale_date").isNotNull())
             .groupBy("sale_date")
             .agg(F.count_distinct("txn_id").alias("txns"), F.coalesce(F.sum("net_h"), F.lit(0)).alias("net_h")))
    trailing = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), 0)
    return daily.select("sale_date", "txns", _money("net_h").alias("day_revenue"),
                        scaled_to_double(F.sum("net_h").over(trailing), 2).alias("rolling_7d_revenue"))


# --- written views and loads ------------------------------------------------------

def sales_detail_frame(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level view: each known-product line with its catalogue names and amounts."""
    amounts = line_amounts(lines)
    products = products.select("product_id", "product_name", "category_name", "segment_name", "style_name")
    disc_known = F.col("discount").isNotNull()
    return (amounts.join(products, F.col("prod_id") == F.col("product_id"))
            .select("txn_id", "start_txn_time", "member", "prod_id", "product_name", "category_name",
                    "segment_name", "style_name", "qty", F.col("price").alias("listed_price"), "discount",
                    F.when(disc_known, _money("discount_h")).alias("discount_amount"),
                    F.when(disc_known, _money("net_h")).alias("net_revenue")))


def sales_detail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the line-level sales view as a table and return the written rows."""
    t = Tables(spark, root)
    out = out or output_root(spark)
    path = write_table(sales_detail_frame(t.basket_lines, t.product_details), out, "sales_detail")
    return spark.read.parquet(path)


def line_rules(lines: DataFrame, products: DataFrame) -> quality.TableRules:
    """The rules for basket lines."""
    rules = {
        "not_null": quality.any_null(LINE_COLUMNS),
        "qty_positive": F.col("qty") <= 0,
        "price_positive": F.col("price") <= 0,
        "discount_range": ~F.col("discount").between(0, 100),
    }
    return quality.TableRules("basket_lines", lines.select(*LINE_COLUMNS), rules, LINE_RULES, {"known_product": ("prod_id", products, "product_id")})


LINE_RULES = ["not_null", "qty_positive", "price_positive", "discount_range", "known_product", quality.REPEATED]


def load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit raw lines, write the clean lines and the quarantine, return the violation counts."""
    t = Tables(spark, root)
    out = out or output_root(spark)
    counts = quality.audit_tables([line_rules(t.basket_lines, t.product_details)], out, "audit-" + input_version(spark, root))
    return counts.select("rule", "violations")


def product_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct transactions per product, exact for small counts."""
    lines = Tables(spark, root).basket_lines.filter(F.col("prod_id").isNotNull())
    return approx_distinct(lines, ["prod_id"], ["txn_id"]).withColumnRenamed("approx_txn_id", "approx_txns")


# --- catalogue tree -----------------------------------------------------------------

def product_tree_frame(hierarchy: DataFrame, prices: DataFrame) -> DataFrame:
    """Rebuild the flat catalogue from a tree of categories, segments and styles, and style prices.

    ``hierarchy`` has ``id, parent_id, level_text, level_name``, with any number of other levels between these;
    ``prices`` has ``id`` (a style node), ``product_id`` and ``price``.
    The product name is ``<style> <segment> - <category>``.
    """
    paths = flatten_tree(hierarchy, "level_name", ["level_text"])

    def node(level: str) -> Column:
        return F.try_element_at(F.filter("path", lambda x: x["level_name"] == level), F.lit(-1))

    tree = paths.select("id", node("Category").alias("c"), node("Segment").alias("s"), node("Style").alias("t")).filter(
        "c is not null and s is not null and t is not null")
    name = F.concat_ws(" ", "t.level_text", F.concat_ws(" - ", "s.level_text", "c.level_text"))
    return prices.join(tree, "id").select(
        "product_id", "price", name.alias("product_name"), F.col("c.id").alias("category_id"), F.col("s.id").alias("segment_id"),
        F.col("t.id").alias("style_id"), F.col("c.level_text").alias("category_name"), F.col("s.level_text").alias("segment_name"),
        F.col("t.level_text").alias("style_name"))


def tree_sales_frame(lines: DataFrame, hierarchy: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products, units and net revenue on or below every node of the product tree; and the nodes caught in a loop or below one."""
    pairs, stray = ancestors(hierarchy)
    depth = pairs.groupBy("id").agg((F.max("distance") + 1).alias("depth"))
    catalogue = products.select("product_id", F.col("style_id").cast("long").alias("id")).distinct()
    # In hundredths, so that discounts in percent stay whole numbers.
    net = F.col("qty").cast("decimal(20,0)") * F.col("price") * (100 - F.coalesce("discount", F.lit(0)))
    sold = lines.groupBy(F.col("prod_id").alias("product_id")).agg(F.sum("qty").alias("units"), F.sum(net).alias("net"))
    on_node = catalogue.join(sold, "product_id", "left")
    below = on_node.join(pairs, "id").groupBy(F.col("ancestor").alias("id")).agg(
        F.count_distinct("product_id").alias("products"), F.sum("units").alias("units"), F.sum("net").alias("net"))
    sales = hierarchy.join(depth, "id").join(below, "id", "left").select(
        "id", "level_name", "level_text", F.col("depth").cast("int"), F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"), (F.coalesce("net", F.lit(0)) / 100).cast("decimal(20,2)").alias("net_revenue"))
    return sales, hierarchy.join(stray, "id", "left_semi")


def tree_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales of every node of the product tree; nodes whose parents form a loop go to ``product_tree_loops``."""
    t = Tables(spark, root)
    sales, stray = tree_sales_frame(t.basket_lines, t.product_hierarchy, t.product_details)
    write_table(stray, out or output_root(spark), "product_tree_loops")
    return sales


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns, over views named after the tables.  Tests
# compare every query with its statement.

_LINES_SQL = """lines AS (
  SELECT *, CAST(qty AS BIGINT) * price AS gross,
         CAST(qty AS BIGINT) * price * coalesce(discount, 0) AS disc_h,
         CAST(qty AS BIGINT) * price * (100 - coalesce(discount, 0)) AS net_h
  FROM basket_lines)"""
_JOINED_SQL = _LINES_SQL + """,
joined AS (SELECT l.*, p.product_name, p.segment_name, p.category_name, p.style_name
           FROM lines l JOIN product_details p ON l.prod_id = p.product_id)"""
_TXNS_SQL = _LINES_SQL + """,
txns AS (SELECT txn_id, coalesce(bool_or(member), false) AS is_member, sum(net_h) AS net_h,
                sum(disc_h) AS disc_h, count(DISTINCT prod_id) AS products
         FROM lines WHERE txn_id IS NOT NULL GROUP BY txn_id)"""
_JAN = "CAST(start_txn_time AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'"

OVERVIEW_SQL = f"""WITH {_LINES_SQL}
SELECT CAST(sum(qty) AS BIGINT) AS total_quantity_sold, CAST(sum(gross) AS BIGINT) AS total_gross_revenue,
       CAST(coalesce(sum(disc_h), 0) AS DOUBLE) / 100 AS total_discount_amount,
       count(DISTINCT txn_id) AS unique_transactions
FROM lines"""

TXN_STATS_SQL = f"""WITH {_TXNS_SQL}
SELECT {sql_ratio('sum(products)', 'count(*)')} AS avg_unique_products_per_txn,
       {sql_ratio('sum(disc_h)', 'count(*)', num_scale=2)} AS avg_discount_per_txn
FROM txns"""

TXN_REVENUE_QUARTILES_SQL = f"""WITH {_TXNS_SQL}
SELECT quantile_cont(net_h / 100.0, 0.25) AS p25_revenue, quantile_cont(net_h / 100.0, 0.5) AS p50_revenue,
       quantile_cont(net_h / 100.0, 0.75) AS p75_revenue
FROM txns"""

MEMBER_SPLIT_SQL = f"""WITH {_TXNS_SQL},
types AS (SELECT * FROM (VALUES ('Member', true), ('Non-Member', false)) t(customer_type, is_member)),
per AS (SELECT is_member, count(*) AS n, sum(net_h) AS net_h FROM txns GROUP BY is_member)
SELECT customer_type, coalesce(n, 0) AS transactions,
       {sql_ratio('coalesce(n, 0)', '(SELECT count(*) FROM txns)', percent=True)} AS pct_of_transactions,
       {sql_ratio('net_h', 'n', num_scale=2)} AS avg_net_revenue
FROM types LEFT JOIN per USING (is_member)"""

TOP_PRODUCTS_SQL = f"""WITH {_JOINED_SQL}
SELECT product_name, CAST(sum(gross) AS BIGINT) AS gross_revenue FROM joined
GROUP BY prod_id, product_name ORDER BY gross_revenue DESC, product_name LIMIT 3"""

SEGMENT_TOTALS_SQL = f"""WITH {_JOINED_SQL}
SELECT segment_name, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(net_h) AS DOUBLE) / 100 AS net_revenue,
       CAST(sum(disc_h) AS DOUBLE) / 100 AS total_discount
FROM joined GROUP BY segment_name"""

CATEGORY_TOTALS_SQL = SEGMENT_TOTALS_SQL.replace("segment_name", "category_name")

BEST_SELLERS_SQL = f"""WITH {_JOINED_SQL},
per AS (SELECT product_name, segment_name, category_name, CAST(sum(qty) AS BIGINT) AS total_qty
        FROM joined GROUP BY prod_id, product_name, segment_name, category_name)
SELECT 'segment' AS level, segment_name AS group_name, product_name, total_qty FROM per
WHERE total_qty = (SELECT max(total_qty) FROM per p2 WHERE p2.segment_name = per.segment_name)
UNION ALL
SELECT 'category', category_name, product_name, total_qty FROM per
WHERE total_qty = (SELECT max(total_qty) FROM per p2 WHERE p2.category_name = per.category_name)"""

REVENUE_SHARES_SQL = f"""WITH {_JOINED_SQL},
prod AS (SELECT segment_name, category_name, product_name, sum(net_h) AS net_h FROM joined
         GROUP BY prod_id, product_name, segment_name, category_name),
seg AS (SELECT category_name, segment_name, sum(net_h) AS net_h FROM prod GROUP BY ALL),
cat AS (SELECT category_name, sum(net_h) AS net_h FROM prod GROUP BY ALL),
total AS (SELECT sum(net_h) AS net_h FROM lines)
SELECT 'product' AS level, p.segment_name AS parent, p.product_name AS name, CAST(p.net_h AS DOUBLE) / 100 AS revenue,
       {sql_ratio('p.net_h', 's.net_h', percent=True)} AS pct_of_parent
FROM prod p JOIN seg s USING (segment_name, category_name)
UNION ALL
SELECT 'segment', s.category_name, s.segment_name, CAST(s.net_h AS DOUBLE) / 100,
       {sql_ratio('s.net_h', 'c.net_h', percent=True)}
FROM seg s JOIN cat c USING (category_name)
UNION ALL
SELECT 'category', NULL, c.category_name, CAST(c.net_h AS DOUBLE) / 100, {sql_ratio('c.net_h', 't.net_h', percent=True)}
FROM cat c, total t"""

PENETRATION_SQL = f"""WITH pairs AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines WHERE txn_id IS NOT NULL),
total AS (SELECT count(DISTINCT txn_id) AS n FROM basket_lines)
SELECT p.product_name, count(*) AS txns_with_product, {sql_ratio('count(*)', 'max(t.n)', percent=True)} AS penetration_pct
FROM pairs JOIN product_details p ON pairs.prod_id = p.product_id, total t GROUP BY p.product_id, p.product_name"""

TOP_TRIPLE_SQL = f"""WITH {_JOINED_SQL},
numbered AS (SELECT row_number() OVER () AS rid, txn_id, prod_id, product_name FROM joined WHERE txn_id IS NOT NULL)
SELECT a.product_name AS product_1, b.product_name AS product_2, c.product_name AS product_3,
       count(*) AS combo_count
FROM numbered a JOIN numbered b ON a.txn_id = b.txn_id AND a.product_name < b.product_name AND a.prod_id <> b.prod_id
JOIN numbered c ON a.txn_id = c.txn_id AND b.product_name < c.product_name AND c.prod_id NOT IN (a.prod_id, b.prod_id)
GROUP BY ALL ORDER BY combo_count DESC, product_1, product_2, product_3 LIMIT 1"""

PAIR_AFFINITY_SQL = f"""WITH pairs AS (SELECT DISTINCT txn_id, prod_id FROM basket_lines
                                        WHERE txn_id IS NOT NULL AND prod_id IS NOT NULL),
per_item AS (SELECT prod_id, count(*) AS n FROM pairs GROUP BY prod_id),
total AS (SELECT count(DISTINCT txn_id) AS n FROM basket_lines WHERE txn_id IS NOT NULL)
SELECT a.prod_id AS product_a, b.prod_id AS product_b, count(*) AS together_txns,
       {sql_ratio('count(*)', 'max(t.n)', places=4, percent=True)} AS support_pct,
       {sql_ratio('count(*)', 'max(i.n)', places=4, percent=True)} AS confidence_pct
FROM pairs a JOIN pairs b ON a.txn_id = b.txn_id AND a.prod_id <> b.prod_id
JOIN per_item i ON i.prod_id = a.prod_id, total t GROUP BY a.prod_id, b.prod_id"""

MONTH_SUMMARY_SQL = f"""WITH {_LINES_SQL}
SELECT 'High Level' AS report_section, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(gross) AS BIGINT) AS gross_revenue,
       CAST(coalesce(sum(net_h), 0) AS DOUBLE) / 100 AS net_revenue,
       CAST(coalesce(sum(disc_h), 0) AS DOUBLE) / 100 AS total_discounts, count(DISTINCT txn_id) AS unique_transactions
FROM lines WHERE {_JAN}"""

MONTH_PRODUCTS_SQL = f"""WITH {_JOINED_SQL}
SELECT product_name, segment_name, category_name, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(gross) AS BIGINT) AS gross_revenue, CAST(sum(net_h) AS DOUBLE) / 100 AS net_revenue,
       CAST(sum(disc_h) AS DOUBLE) / 100 AS total_discount
FROM joined WHERE {_JAN} GROUP BY prod_id, product_name, segment_name, category_name"""

MONTH_MEMBERS_SQL = f"""WITH {_LINES_SQL},
txns AS (SELECT txn_id, coalesce(bool_or(member), false) AS is_member, sum(net_h) AS net_h
         FROM lines WHERE txn_id IS NOT NULL AND {_JAN} GROUP BY txn_id),
types AS (SELECT * FROM (VALUES ('Member', true), ('Non-Member', false)) t(customer_type, is_member)),
per AS (SELECT is_member, count(*) AS n, sum(net_h) AS net_h FROM txns GROUP BY is_member)
SELECT customer_type, coalesce(n, 0) AS transactions, {sql_ratio('net_h', 'n', num_scale=2)} AS avg_revenue_per_txn,
       CAST(net_h AS DOUBLE) / 100 AS total_revenue
FROM types LEFT JOIN per USING (is_member)"""

DAILY_REVENUE_ROLLING_SQL = f"""WITH {_LINES_SQL},
daily AS (SELECT CAST(start_txn_time AS DATE) AS sale_date, count(DISTINCT txn_id) AS txns,
                 coalesce(sum(net_h), 0) AS net_h
          FROM lines WHERE start_txn_time IS NOT NULL GROUP BY 1)
SELECT sale_date, txns, CAST(net_h AS DOUBLE) / 100 AS day_revenue,
       CAST(sum(net_h) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS rolling_7d_revenue
FROM daily"""

SALES_DETAIL_SQL = f"""WITH {_JOINED_SQL}
SELECT txn_id, start_txn_time, member, prod_id, product_name, category_name, segment_name, style_name, qty,
       price AS listed_price, discount,
       CASE WHEN discount IS NOT NULL THEN CAST(disc_h AS DOUBLE) / 100 END AS discount_amount,
       CASE WHEN discount IS NOT NULL THEN CAST(net_h AS DOUBLE) / 100 END AS net_revenue
FROM joined"""

LOAD_AUDIT_SQL = """WITH b AS (SELECT * FROM basket_lines),
flags AS (
  SELECT (prod_id IS NULL OR qty IS NULL OR price IS NULL OR discount IS NULL OR member IS NULL OR txn_id IS NULL
          OR start_txn_time IS NULL) AS not_null,
         coalesce(qty <= 0, false) AS qty_positive, coalesce(price <= 0, false) AS price_positive,
         coalesce(discount NOT BETWEEN 0 AND 100, false) AS discount_range,
         (prod_id IS NOT NULL AND prod_id NOT IN (SELECT product_id FROM product_details WHERE product_id IS NOT NULL))
           AS known_product
  FROM b)
SELECT 'not_null' AS rule, count_if(not_null) AS violations FROM flags
UNION ALL SELECT 'qty_positive', count_if(qty_positive) FROM flags
UNION ALL SELECT 'price_positive', count_if(price_positive) FROM flags
UNION ALL SELECT 'discount_range', count_if(discount_range) FROM flags
UNION ALL SELECT 'known_product', count_if(known_product) FROM flags
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM b) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b))"""

BASKET_SIZE_MIX_SQL = f"""WITH {_TXNS_SQL}
SELECT CAST(products AS BIGINT) AS basket_size, count(*) AS transactions,
       {sql_ratio('count(*)', '(SELECT count(*) FROM txns)', percent=True)} AS pct_of_transactions,
       CAST(sum(net_h) AS DOUBLE) / 100 AS net_revenue, {sql_ratio('sum(net_h)', 'count(*)', num_scale=2)} AS avg_net_revenue
FROM txns GROUP BY products"""

TREE_SALES_SQL = """WITH RECURSIVE h AS (SELECT * FROM product_hierarchy),
down AS (SELECT id, 1 AS depth FROM h WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM h)
         UNION ALL SELECT h.id, depth + 1 FROM h JOIN down ON h.parent_id = down.id),
up AS (SELECT id, id AS ancestor FROM down UNION ALL SELECT up.id, h.parent_id FROM up JOIN h ON h.id = up.ancestor WHERE h.parent_id IN (SELECT id FROM h)),
p AS (SELECT DISTINCT product_id, style_id FROM product_details),
sold AS (SELECT prod_id, sum(qty) AS units, sum(CAST(qty AS HUGEINT) * price * (100 - coalesce(discount, 0))) AS net FROM basket_lines GROUP BY 1),
below AS (SELECT up.ancestor AS id, count(DISTINCT product_id) AS products, sum(units) AS units, sum(net) AS net
          FROM p JOIN up ON p.style_id = up.id LEFT JOIN sold ON sold.prod_id = p.product_id GROUP BY 1)
SELECT h.id, level_name, level_text, depth, coalesce(products, 0) AS products, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(CAST(net AS DECIMAL(30, 0)), 0) / 100 AS DECIMAL(20, 2)) AS net_revenue
FROM down JOIN h USING (id) LEFT JOIN below USING (id)"""
