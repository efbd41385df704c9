"""Ledger: a neobank's transactions and its customers' node allocations.

``bank_txns`` holds positive amounts whose sign comes from the type
(deposits add, withdrawals and purchases subtract; types are trimmed and
lower-cased first).  ``customer_nodes`` is a type-2 slowly changing
dimension: inclusive ``[start_date, end_date]`` ranges, ``9999-12-31``
marking the current row.

Balances run per customer in the fixed order ``(txn_date, txn_type,
txn_amount)``, so same-day ties are deterministic.  Every per-customer window
shuffles once on ``customer_id``; monthly reports are then small aggregates.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, round_double, sql_ratio
from tillroll.operators import finance, quality
from tillroll.operators.history import scd2_store_merge
from tillroll.operators.metrics import exact_ratio_sum, percentiles
from tillroll.operators.sketches import approx_quantiles
from tillroll.operators.states import attach_history, calendar, in_force, running_months
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import checkpoint_root, input_version

CURRENT = dt.date(9999, 12, 31)
DATA_END = dt.date(2020, 4, 30)
ANNUAL_RATE = 0.06
DAILY_SIMPLE_NUM, DAILY_SIMPLE_DEN = 6, 36500          # 0.06 / 365 as a fraction
DAILY_COMPOUND = 1.06 ** (1 / 365) - 1
BALANCE_ORDER = ["txn_date", "txn_type", "txn_amount"]


def _txns(t: Tables) -> DataFrame:
    """Transactions with the normalized type and signed amount."""
    return (t.bank_txns.withColumn("txn_type", finance.normalized_type("txn_type"))
            .withColumn("signed", finance.signed_amount("txn_type")))


def running_balance_frame(txns: DataFrame) -> DataFrame:
    signed = (txns.withColumn("txn_type", finance.normalized_type("txn_type"))
              .withColumn("signed", finance.signed_amount("txn_type")))
    return finance.running_balance(signed, "customer_id", BALANCE_ORDER)


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance after every transaction, per customer."""
    rb = running_balance_frame(Tables(spark, root).bank_txns)
    return rb.select("customer_id", "txn_date", "txn_type", "txn_amount",
                     F.col("running_balance").cast("long").alias("running_balance"))


def closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance of every customer at the end of every month they transacted in."""
    return finance.closing_balances(_txns(Tables(spark, root)), "customer_id", "txn_date")


# --- node allocations --------------------------------------------------------

def unique_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nodes in the whole network."""
    return Tables(spark, root).customer_nodes.agg(F.count_distinct("node_id").alias("unique_nodes"))


def region_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nodes and customers per region."""
    return (Tables(spark, root).customer_nodes.groupBy("region_id")
            .agg(F.count_distinct("node_id").alias("node_count"),
                 F.count_distinct("customer_id").alias("customer_count")))


def reallocation_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean and percentiles of days spent on a node before reallocation, per region and overall."""
    closed = (Tables(spark, root).customer_nodes
              .filter(F.col("end_date") != F.lit(CURRENT))
              .withColumn("days", F.datediff("end_date", "start_date")))
    names = ["median_days", "p80_days", "p95_days"]
    ps = [0.5, 0.8, 0.95]
    means = [F.sum("days").alias("_sum"), F.count("days").alias("_n")]
    per_region = (closed.groupBy("region_id").agg(*means)
                  .join(percentiles(closed, "days", ps, names, by=["region_id"]), "region_id", "left"))
    overall = (closed.agg(*means).crossJoin(F.broadcast(percentiles(closed, "days", ps, names)))
               .select(F.lit(None).cast("smallint").alias("region_id"), "*"))
    both = per_region.unionByName(overall)
    return both.select("region_id", ratio("_sum", "_n", 2).alias("avg_days"), *names)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the customer's current node allocation."""
    t = Tables(spark, root)
    current = (t.customer_nodes.filter(F.col("end_date") == F.lit(CURRENT))
               .select("customer_id", "region_id", "node_id", F.col("start_date").alias("node_start"),
                       F.col("end_date").alias("node_end")))
    return (t.bank_txns.join(current, "customer_id")
            .select("customer_id", "region_id", "node_id", "node_start", "node_end", "txn_date", "txn_type",
                    "txn_amount", finance.signed_amount(other=F.lit(None)).alias("signed_amount")))


def node_at_txn(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with every node allocation that covers its date."""
    t = Tables(spark, root)
    nodes = t.customer_nodes.withColumn("node_start", F.col("start_date"))
    return attach_history(t.bank_txns, "customer_id", "txn_date", nodes, "start_date", "end_date", ["region_id", "node_id", "node_start"])


def node_utilisation_frame(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per region, node and month: customers and transactions in the month, and the balance held at its end.

    A customer's transactions and balance lie on the node in force on the day.  Balances move whenever a customer
    transacts or changes nodes: what the customer had leaves the old node, and what they have now comes to
    the new one.  Adding up these moves gives the month-end balances without a row per customer and month.
    """
    signed = txns.withColumn("signed", finance.signed_amount("txn_type"))
    active = signed.groupBy("customer_id", F.col("txn_date").alias("day")).agg(F.count("*").alias("rows"), F.sum("signed").alias("amount"))
    ends = nodes.filter(F.col("end_date") < F.lit(CURRENT)).select("customer_id", F.date_add("end_date", 1).alias("day"))
    turns = nodes.select("customer_id", F.col("start_date").alias("day")).union(ends).select("*", F.lit(0).alias("rows"), F.lit(0).alias("amount"))
    days = active.union(turns).groupBy("customer_id", "day").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    placed = in_force(days, "customer_id", "day", nodes, "start_date", "end_date", ["region_id", "node_id"])
    order = Window.partitionBy("customer_id").orderBy("day")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = placed.withColumn("month_start", finance.month_start("day")).withColumn("now", F.struct(
        "region_id", "node_id", F.sum("amount").over(upto).alias("balance"), (F.sum("rows").over(upto) > 0).cast("int").alias("holders")))
    left = F.lag("now").over(order)
    left = F.struct(left["region_id"].alias("region_id"), left["node_id"].alias("node_id"), (-left["balance"]).alias("balance"),
                    (-left["holders"]).alias("holders"))
    place = ["region_id", "node_id"]
    moves = held.withColumn("left", left).select("month_start", F.inline(F.array("now", "left")))
    active_months = held.filter("rows > 0")
    balances = running_months(moves, active_months.select("month_start"), ["balance", "holders"], place)
    used = active_months.groupBy("month_start", *place).agg(F.count_distinct("customer_id").alias("customers"), F.sum("rows").alias("transactions"))
    both = balances.unionByName(used, allowMissingColumns=True).groupBy(*place, "month_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "transactions", "balance", "holders")])
    return both.filter("transactions > 0 or holders > 0").select(*place, "month_start", "customers", "transactions", F.col("balance").alias("month_end_balance"))


def node_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """How much each network node was used, month by month."""
    t = Tables(spark, root)
    return node_utilisation_frame(t.bank_txns, t.customer_nodes)


# --- transaction mix -------------------------------------------------------------

def txn_type_volume(spark: SparkSession, root: str) -> DataFrame:
    """Number and total amount of transactions per normalized type."""
    txns = _txns(Tables(spark, root)).filter(F.col("txn_type").isNotNull())
    return txns.groupBy("txn_type").agg(F.count(F.lit(1)).alias("txn_count"),
                                        F.sum("txn_amount").cast("long").alias("total_amount"))


def deposit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean deposit count and mean total deposited among depositors."""
    deposits = _txns(Tables(spark, root)).filter(F.col("txn_type") == "deposit")
    per_customer = deposits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                       F.sum("txn_amount").alias("total"))
    return per_customer.agg(ratio(F.sum("n"), F.count(F.lit(1)), 2).alias("avg_deposit_count_per_customer"),
                            ratio(F.sum("total"), F.count(F.lit(1)), 2).alias("avg_total_deposited_per_customer"))


def active_savers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Customers per month with more than one deposit and at least one withdrawal or purchase."""
    txns = _txns(Tables(spark, root)).withColumn("month_start", finance.month_start("txn_date"))
    per = txns.groupBy("customer_id", "month_start").agg(
        F.count_if(F.col("txn_type") == "deposit").alias("deposits"),
        F.count_if(F.col("txn_type").isin(*finance.DEBIT_TYPES)).alias("debits"))
    return (per.filter((F.col("deposits") > 1) & (F.col("debits") >= 1))
            .groupBy("month_start").agg(F.count(F.lit(1)).alias("qualifying_customers")))


def balance_growth(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers whose last monthly closing balance beats their first by over 5%."""
    cb = closing_balances(spark, root)
    per = cb.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by("closing_balance", "month_start").alias("first"),
        F.max_by("closing_balance", "month_start").alias("last"))
    considered = per.filter(F.col("months") >= 2)
    # last > 1.05 * first  <=>  100 * last > 105 * first, in integers
    grew = F.col("last") * 100 > F.col("first") * 105
    return considered.agg(ratio(F.count_if(grew), F.count(F.lit(1)), 2, percent=True)
                          .alias("pct_customers_grew_over_5"))


def balance_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of month-end balances per month."""
    cb = closing_balances(spark, root)
    return approx_quantiles(cb, "closing_balance", [0.5, 0.9, 0.99],
                            ["p50_balance", "p90_balance", "p99_balance"], by=["month_start"])


# --- data allocation policies ---------------------------------------------------

def alloc_prev_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Policy 1: positive month-end balances provisioned for the following month."""
    cb = closing_balances(spark, root)
    return (cb.withColumn("month_start", F.add_months("month_start", 1))
            .groupBy("month_start")
            .agg(F.sum(F.greatest("closing_balance", F.lit(0))).cast("long").alias("total_data_required")))


def _balances_by_month(t: Tables) -> DataFrame:
    rb = running_balance_frame(t.bank_txns)
    return rb.withColumn("month_start", finance.month_start("txn_date"))


def alloc_month_mean(spark: SparkSession, root: str) -> DataFrame:
    """Policy 2: per month, the sum over customers of their mean running balance, floored at 0.

    ``max(mean, 0)`` is ``max(sum, 0) / rows``, so each customer-month adds
    an exact fraction; the fractions are summed exactly and rounded once.
    """
    rb = _balances_by_month(Tables(spark, root))
    per = rb.groupBy("customer_id", "month_start").agg(
        F.greatest(F.sum("running_balance"), F.lit(0)).alias("_pos"), F.count(F.lit(1)).alias("_n"))
    return exact_ratio_sum(per, ["month_start"], "_pos", "_n", "total_data_required", 2)


def alloc_realtime(spark: SparkSession, root: str) -> DataFrame:
    """Policy 3: per month, the sum of every post-transaction balance, floored at 0."""
    rb = _balances_by_month(Tables(spark, root))
    return (rb.groupBy("month_start")
            .agg(F.sum(F.greatest("running_balance", F.lit(0))).cast("long").alias("total_data_required")))


def _policy_inputs(t: Tables) -> DataFrame:
    """Per customer and active month: closing, summed and summed positive running balances, row count.

    One window pass over the transactions serves all three policies; the
    closing balance is the running balance of the month's last row.
    """
    rb = _balances_by_month(t)
    last = F.struct(*[F.col(c) for c in BALANCE_ORDER])
    return rb.groupBy("customer_id", "month_start").agg(
        F.max_by("running_balance", last).alias("closing"), F.sum("running_balance").alias("total"),
        F.sum(F.greatest("running_balance", F.lit(0))).alias("positive"), F.count(F.lit(1)).alias("rows"))


def alloc_compare(spark: SparkSession, root: str) -> DataFrame:
    """The three allocation policies side by side, for months all three cover.

    The per customer-month inputs feed three aggregations; they are
    checkpointed once (one row per customer and active month, far fewer
    than transactions) so the balance windows run a single time.
    """
    checkpoint_root(spark)
    per = _policy_inputs(Tables(spark, root)).checkpoint(eager=True)
    p1 = (per.groupBy(F.add_months("month_start", 1).alias("month_start"))
          .agg(F.sum(F.greatest("closing", F.lit(0))).cast("long").alias("option_1_prev_month_end")))
    p2 = exact_ratio_sum(per.withColumn("_pos", F.greatest("total", F.lit(0))), ["month_start"], "_pos", "rows",
                         "option_2_avg_30d", 2)
    p3 = per.groupBy("month_start").agg(F.sum("positive").cast("long").alias("option_3_realtime"))
    return (p1.join(p2, "month_start").join(p3, "month_start")
            .select("month_start", "option_1_prev_month_end", "option_2_avg_30d", "option_3_realtime"))


# --- interest -----------------------------------------------------------------------

def _positive_by_month(t: Tables) -> DataFrame:
    rb = _balances_by_month(t)
    return rb.groupBy("month_start").agg(F.sum(F.greatest("running_balance", F.lit(0))).alias("pos"))


def interest_simple(spark: SparkSession, root: str) -> DataFrame:
    """Monthly interest at 6% a year, once per transaction row, with a running total.

    Interest is linear in the balance, so each month's interest is its summed
    positive balance times 6 / 36500, computed as an exact ratio.
    """
    monthly = _positive_by_month(Tables(spark, root))
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month_start",
        ratio(F.col("pos") * DAILY_SIMPLE_NUM, F.lit(DAILY_SIMPLE_DEN), 2).alias("interest_earned"),
        ratio(F.sum("pos").over(upto) * DAILY_SIMPLE_NUM, F.lit(DAILY_SIMPLE_DEN), 2).alias("cumulative_interest"))


def interest_compound(spark: SparkSession, root: str) -> DataFrame:
    """Monthly interest at the daily rate equivalent to 6% a year, once per row, and positive balances."""
    monthly = _positive_by_month(Tables(spark, root))
    return monthly.select(
        "month_start",
        round_double(F.col("pos").cast("double") * F.lit(DAILY_COMPOUND), 2).alias("compound_interest_earned"),
        F.col("pos").cast("double").alias("total_positive_balance"))


def daily_interest_accrual(spark: SparkSession, root: str, end: dt.date = DATA_END) -> DataFrame:
    """Daily-compounded interest per customer on positive end-of-day balances."""
    txns = _txns(Tables(spark, root))
    daily = txns.groupBy("customer_id", "txn_date").agg(F.sum("signed").alias("amount"))
    return finance.daily_compound_interest(daily, "customer_id", "txn_date", "amount", end.isoformat(), DAILY_COMPOUND)


def storage_projection_frame(txns: DataFrame, rate: float = DAILY_COMPOUND) -> DataFrame:
    """Storage to provide at every month end: all positive balances, without and with daily compounding interest.

    Between two transactions a positive balance grows at the same rate as all others.  So each
    is brought to its value on one common day, these values are added up month by month, and the
    sum is brought to the month's end: nothing is computed for months in which a customer did nothing.
    """
    daily = txns.withColumn("signed", finance.signed_amount("txn_type")).groupBy("customer_id", "txn_date").agg(F.sum("signed").alias("amount"))
    grown = finance.compounding_balances(daily, "customer_id", "txn_date", "amount", rate)
    order = Window.partitionBy("customer_id").orderBy("month_start")
    plain = daily.groupBy("customer_id", finance.month_start("txn_date").alias("month_start")).agg(F.sum("amount").alias("net"))
    plain = plain.withColumn("plain", F.greatest(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
    log = math.log1p(rate)
    last = grown.groupBy("customer_id", finance.month_start("txn_date").alias("month_start")).agg(
        F.max(F.struct("txn_date", "balance")).alias("s")).withColumn(
        "value", F.greatest("s.balance", F.lit(0.0)) * F.exp(F.unix_date("s.txn_date") * F.lit(-log)))
    both = plain.join(last, ["customer_id", "month_start"])
    changes = both.select("month_start", *[(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c) for c in ("plain", "value")])
    months = running_months(changes, calendar(daily, "txn_date"), ["plain", "value"])
    interest = F.col("value") * F.exp((F.unix_date(F.last_day("month_start")) + 1) * F.lit(log))
    months = months.select("month_start", F.col("plain").cast("long").alias("storage_plain"),
                           F.greatest(interest, F.col("plain").cast("double")).alias("storage_with_interest"))
    extra = F.try_divide((F.col("storage_with_interest") - F.col("storage_plain")) * 100, F.col("storage_plain"))
    return months.withColumn("extra_pct", extra)


def storage_projection(spark: SparkSession, root: str) -> DataFrame:
    """Data storage to provide at each month end, without interest and with 6% a year on customers' balances."""
    return storage_projection_frame(Tables(spark, root).bank_txns)


# --- audit and history maintenance ------------------------------------------------

TXN_COLUMNS = ["customer_id", "txn_date", "txn_type", "txn_amount"]
NODE_COLUMNS = ["customer_id", "region_id", "node_id", "start_date", "end_date"]


def audit_txns(txns: DataFrame) -> DataFrame:
    rules = {
        "not_null": quality.any_null(TXN_COLUMNS),
        "txn_type_exact": ~F.col("txn_type").isin("deposit", "withdrawal", "purchase"),
        "amount_positive": F.col("txn_amount") <= 0,
    }
    return quality.flag_rules(quality.group_copies(txns.select(*TXN_COLUMNS)), rules)


def audit_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows with the rules they break; overlap is checked per customer.

    Sorted by ``(start_date, end_date)``, a row overlaps an earlier row when
    the latest earlier end reaches its start, and a later row when the next
    row starts on or before its end.
    """
    grouped = quality.group_copies(nodes.select(*NODE_COLUMNS))
    w = Window.partitionBy("customer_id").orderBy("start_date", "end_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    grouped = (grouped.withColumn("_prev_end", F.max("end_date").over(before))
               .withColumn("_next_start", F.lead("start_date").over(w)))
    overlap = ((F.col("_prev_end") >= F.col("start_date"))
               | (F.col("_next_start") <= F.col("end_date")) | (F.col("copies") > 1))
    rules = {
        "not_null": quality.any_null(NODE_COLUMNS),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "node_range": ~F.col("node_id").between(1, 5),
        "overlap": overlap,
    }
    return quality.flag_rules(grouped, rules).drop("_prev_end", "_next_start")


def load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit transactions and node allocations; write clean and quarantined rows; return counts.

    The counts are of the rows as they came.  Clean transactions have their
    type normalised first, so a type with spaces or capitals is no reason to quarantine a row.
    """
    t = Tables(spark, root)
    out = out or output_root(spark)
    version = "audit-" + input_version(spark, root)
    txn_flags = spark.read.parquet(write_table(audit_txns(t.bank_txns), out, "bank_txns_audit", version))
    node_flags = quality.write_audited(audit_nodes(t.customer_nodes), NODE_COLUMNS, out, "customer_nodes", version)
    typed = audit_txns(t.bank_txns.withColumn("txn_type", finance.normalized_type("txn_type")))
    write_table(quality.clean_rows(typed, TXN_COLUMNS), out, "bank_txns_clean", version)
    write_table(quality.quarantined_rows(typed, TXN_COLUMNS), out, "bank_txns_quarantine", version)
    counts_t = quality.violation_counts(txn_flags, ["not_null", "txn_type_exact", "amount_positive", quality.REPEATED])
    counts_n = quality.violation_counts(node_flags, ["not_null", "end_before_start", "node_range", "overlap"])
    return (counts_t.select(F.lit("bank_txns").alias("table_name"), "rule", "violations")
            .unionByName(counts_n.select(F.lit("customer_nodes").alias("table_name"), "rule", "violations")))


def node_history_merge(spark: SparkSession, history: DataFrame, changes: DataFrame, store: str,
                       batch_id: str) -> DataFrame:
    """Apply a batch of node moves to the stored node history (type-2 merge).

    ``changes`` has ``customer_id, node_id, effective_date``.  See
    ``operators.history.scd2_store_merge`` for how the store stays atomic.
    """
    return scd2_store_merge(spark, history, changes, store, batch_id, key="customer_id",
                            carry=["region_id"], value="node_id", current_end=CURRENT)


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns; tests compare every query with its statement.

_SIGNED_SQL = """t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount WHEN 'withdrawal' THEN -txn_amount
              WHEN 'purchase' THEN -txn_amount ELSE 0 END AS signed
  FROM bank_txns)"""
_RB_SQL = _SIGNED_SQL + """,
rb AS (SELECT *, sum(signed) OVER (PARTITION BY customer_id ORDER BY txn_date, txn_type, txn_amount
                                   ROWS UNBOUNDED PRECEDING) AS running_balance,
              date_trunc('month', txn_date) AS month_start FROM t)"""
_CB_SQL = _SIGNED_SQL + """,
m AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, sum(signed) AS net
      FROM t GROUP BY ALL),
cb AS (SELECT customer_id, month_start,
              CAST(sum(net) OVER (PARTITION BY customer_id ORDER BY month_start) AS BIGINT) AS closing_balance FROM m)"""

RUNNING_BALANCE_SQL = f"""WITH {_RB_SQL}
SELECT customer_id, txn_date, txn_type, txn_amount, CAST(running_balance AS BIGINT) AS running_balance FROM rb"""

CLOSING_BALANCES_SQL = f"WITH {_CB_SQL} SELECT * FROM cb"

REGION_NODES_SQL = """SELECT region_id, count(DISTINCT node_id) AS node_count, count(DISTINCT customer_id) AS customer_count
FROM customer_nodes GROUP BY region_id"""

REALLOCATION_DAYS_SQL = f"""WITH c AS (SELECT region_id, CAST(end_date - start_date AS BIGINT) AS days FROM customer_nodes
           WHERE end_date <> DATE '9999-12-31'),
g AS (SELECT region_id, sum(days) AS s, count(days) AS n, quantile_cont(days, 0.5) AS median_days,
             quantile_cont(days, 0.8) AS p80_days, quantile_cont(days, 0.95) AS p95_days FROM c GROUP BY region_id
      UNION ALL
      SELECT NULL, sum(days), count(days), quantile_cont(days, 0.5), quantile_cont(days, 0.8),
             quantile_cont(days, 0.95) FROM c)
SELECT region_id, {sql_ratio('s', 'n')} AS avg_days, median_days, p80_days, p95_days FROM g"""

CUSTOMER_SUMMARY_SQL = """SELECT x.customer_id, n.region_id, n.node_id, n.start_date AS node_start, n.end_date AS node_end,
       x.txn_date, x.txn_type, x.txn_amount,
       CASE lower(trim(x.txn_type)) WHEN 'deposit' THEN x.txn_amount WHEN 'withdrawal' THEN -x.txn_amount
            WHEN 'purchase' THEN -x.txn_amount END AS signed_amount
FROM bank_txns x JOIN customer_nodes n ON x.customer_id = n.customer_id AND n.end_date = DATE '9999-12-31'"""

NODE_AT_TXN_SQL = """SELECT x.customer_id, x.txn_date, x.txn_type, x.txn_amount, n.region_id, n.node_id,
       n.start_date AS node_start
FROM bank_txns x LEFT JOIN customer_nodes n
  ON x.customer_id = n.customer_id AND x.txn_date BETWEEN n.start_date AND n.end_date"""

TXN_TYPE_VOLUME_SQL = f"""WITH {_SIGNED_SQL}
SELECT txn_type, count(*) AS txn_count, CAST(sum(txn_amount) AS BIGINT) AS total_amount FROM t
WHERE txn_type IS NOT NULL GROUP BY txn_type"""

DEPOSIT_STATS_SQL = f"""WITH {_SIGNED_SQL},
d AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS total FROM t WHERE txn_type = 'deposit' GROUP BY 1)
SELECT {sql_ratio('sum(n)', 'count(*)')} AS avg_deposit_count_per_customer,
       {sql_ratio('sum(total)', 'count(*)')} AS avg_total_deposited_per_customer FROM d"""

ACTIVE_SAVERS_MONTHLY_SQL = f"""WITH {_SIGNED_SQL},
per AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
               count_if(txn_type = 'deposit') AS deposits,
               count_if(txn_type IN ('withdrawal', 'purchase')) AS debits FROM t GROUP BY ALL)
SELECT month_start, count(*) AS qualifying_customers FROM per WHERE deposits > 1 AND debits >= 1 GROUP BY 1"""

BALANCE_GROWTH_SQL = f"""WITH {_CB_SQL},
per AS (SELECT customer_id, count(*) AS months, arg_min(closing_balance, month_start) AS first,
               arg_max(closing_balance, month_start) AS last FROM cb GROUP BY 1)
SELECT {sql_ratio('count_if(last * 100 > first * 105)', 'count(*)', percent=True)} AS pct_customers_grew_over_5
FROM per WHERE months >= 2"""

ALLOC_PREV_MONTH_END_SQL = f"""WITH {_CB_SQL}
SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
       CAST(sum(greatest(closing_balance, 0)) AS BIGINT) AS total_data_required FROM cb GROUP BY 1"""

# Policy 2 sums fractions max(sum, 0) / rows exactly: terms are grouped by their row count and
# brought to the least common multiple of the counts, built by a recursive walk over them.
_POLICY2_SQL = """per AS (SELECT customer_id, CAST(month_start AS DATE) AS month_start,
                     greatest(sum(running_balance), 0) AS pos, count(*) AS n FROM rb GROUP BY ALL),
byn AS (SELECT month_start, n, sum(pos) AS s FROM per GROUP BY ALL),
ns AS (SELECT month_start, n, row_number() OVER (PARTITION BY month_start ORDER BY n) AS k FROM byn),
walk(month_start, k, l) AS (
  SELECT month_start, k, CAST(n AS HUGEINT) FROM ns WHERE k = 1
  UNION ALL
  SELECT w.month_start, w.k + 1, lcm(w.l, CAST(ns.n AS HUGEINT)) FROM walk w
  JOIN ns ON ns.month_start = w.month_start AND ns.k = w.k + 1),
lm AS (SELECT month_start, arg_max(l, k) AS l FROM walk GROUP BY 1),
p2 AS (SELECT b.month_start, sum(CAST(b.s AS HUGEINT) * (lm.l // b.n)) AS num, max(lm.l) AS den
       FROM byn b JOIN lm USING (month_start) GROUP BY 1)"""

ALLOC_MONTH_MEAN_SQL = f"""WITH RECURSIVE {_RB_SQL}, {_POLICY2_SQL}
SELECT month_start, {sql_ratio('num', 'den')} AS total_data_required FROM p2"""

ALLOC_REALTIME_SQL = f"""WITH {_RB_SQL}
SELECT CAST(month_start AS DATE) AS month_start,
       CAST(sum(greatest(running_balance, 0)) AS BIGINT) AS total_data_required FROM rb GROUP BY 1"""

INTEREST_SIMPLE_SQL = f"""WITH {_RB_SQL},
m AS (SELECT CAST(month_start AS DATE) AS month_start, sum(greatest(running_balance, 0)) AS pos FROM rb GROUP BY 1)
SELECT month_start, {sql_ratio('pos * 6', '36500')} AS interest_earned,
       {sql_ratio('sum(pos) OVER (ORDER BY month_start) * 6', '36500')} AS cumulative_interest FROM m"""

INTEREST_COMPOUND_SQL = f"""WITH {_RB_SQL},
m AS (SELECT CAST(month_start AS DATE) AS month_start, sum(greatest(running_balance, 0)) AS pos FROM rb GROUP BY 1)
SELECT month_start, round(CAST(pos AS DOUBLE) * (pow(1.06, 1.0 / 365) - 1), 2) AS compound_interest_earned,
       CAST(pos AS DOUBLE) AS total_positive_balance FROM m"""

ALLOC_COMPARE_SQL = f"""WITH RECURSIVE {_RB_SQL}, {_POLICY2_SQL},
cbm AS (SELECT customer_id, CAST(month_start AS DATE) AS month_start, sum(signed) AS net FROM rb GROUP BY ALL),
cb AS (SELECT customer_id, month_start, sum(net) OVER (PARTITION BY customer_id ORDER BY month_start) AS closing FROM cbm),
p1 AS (SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
              CAST(sum(greatest(closing, 0)) AS BIGINT) AS v FROM cb GROUP BY 1),
p3 AS (SELECT CAST(month_start AS DATE) AS month_start, CAST(sum(greatest(running_balance, 0)) AS BIGINT) AS v
       FROM rb GROUP BY 1)
SELECT p1.month_start, p1.v AS option_1_prev_month_end, {sql_ratio('p2.num', 'p2.den')} AS option_2_avg_30d,
       p3.v AS option_3_realtime
FROM p1 JOIN p2 USING (month_start) JOIN p3 USING (month_start)"""

UNIQUE_NODES_SQL = "SELECT count(DISTINCT node_id) AS unique_nodes FROM customer_nodes"

LOAD_AUDIT_SQL = """WITH x AS (SELECT * FROM bank_txns), n AS (SELECT * FROM customer_nodes),
nd AS (SELECT *, count(*) AS copies FROM n GROUP BY ALL),
ov AS (SELECT a.copies FROM nd a WHERE copies > 1 OR EXISTS (
         SELECT 1 FROM nd b WHERE a.customer_id = b.customer_id
           AND (a.start_date, a.end_date, a.region_id, a.node_id) IS DISTINCT FROM (b.start_date, b.end_date, b.region_id, b.node_id)
           AND b.start_date <= a.end_date AND a.start_date <= b.end_date))
SELECT 'bank_txns' AS table_name, 'not_null' AS rule,
       count_if(customer_id IS NULL OR txn_date IS NULL OR txn_type IS NULL OR txn_amount IS NULL) AS violations FROM x
UNION ALL SELECT 'bank_txns', 'txn_type_exact', count_if(txn_type NOT IN ('deposit', 'withdrawal', 'purchase')) FROM x
UNION ALL SELECT 'bank_txns', 'amount_positive', count_if(txn_amount <= 0) FROM x
UNION ALL SELECT 'bank_txns', 'repeated_row', (SELECT count(*) FROM x) - (SELECT count(*) FROM (SELECT DISTINCT * FROM x))
UNION ALL SELECT 'customer_nodes', 'not_null', count_if(customer_id IS NULL OR region_id IS NULL OR node_id IS NULL
                                                        OR start_date IS NULL OR end_date IS NULL) FROM n
UNION ALL SELECT 'customer_nodes', 'end_before_start', count_if(end_date < start_date) FROM n
UNION ALL SELECT 'customer_nodes', 'node_range', count_if(node_id NOT BETWEEN 1 AND 5) FROM n
UNION ALL SELECT 'customer_nodes', 'overlap', (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) FROM ov)"""

NODE_UTILISATION_SQL = f"""WITH {_SIGNED_SQL},
x AS (SELECT customer_id, txn_date AS day, signed, CAST(date_trunc('month', txn_date) AS DATE) AS month_start FROM t),
ends AS (SELECT m.month_start, c.customer_id, last_day(m.month_start) AS day, sum(signed) AS balance
         FROM (SELECT DISTINCT month_start FROM x) m JOIN x c ON c.day <= last_day(m.month_start) GROUP BY 1, 2),
points AS (SELECT month_start, customer_id, day, 1 AS n, 0 AS balance, 0 AS holders FROM x
           UNION ALL SELECT month_start, customer_id, day, 0, balance, 1 FROM ends),
placed AS (SELECT p.*, n.region_id, n.node_id FROM points p LEFT JOIN (
             SELECT d.customer_id, d.day, arg_max({{'region_id': region_id, 'node_id': node_id}}, start_date) AS s
             FROM (SELECT DISTINCT customer_id, day FROM points) d JOIN customer_nodes c
               ON c.customer_id = d.customer_id AND d.day BETWEEN c.start_date AND c.end_date GROUP BY 1, 2) f
           ON f.customer_id = p.customer_id AND f.day = p.day, LATERAL (SELECT f.s.region_id AS region_id, f.s.node_id AS node_id) n)
SELECT region_id, node_id, month_start, count(DISTINCT CASE WHEN n = 1 THEN customer_id END) AS customers, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(balance) AS BIGINT) AS month_end_balance
FROM placed GROUP BY 1, 2, 3"""
