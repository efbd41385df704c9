"""Subscriptions: a streaming service's plan change log.

``plan_changes`` has one row per plan change, valid until the customer's
next row.  Identical rows are one change, so every query starts from the
distinct rows.  A customer's rows are ordered by ``(start_date, plan_id)``;
every per-customer step is a window on ``customer_id``.

Plans: 0 trial, 1 basic monthly (9.90), 2 pro monthly (19.90),
3 pro annual (199.00), 4 churn.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, sql_ratio
from tillroll.operators import quality
from tillroll.operators.billing import PLANS, billing_schedule
from tillroll.operators.metrics import histogram, ordered_list
from tillroll.operators.states import calendar, monthly_moves, running_months
from tillroll.operators.temporal import state_as_of, time_to_event, transitions
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import input_version, new_version

# Plan ids and names of the service.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
# The paying plans: name, price, months between bills, whether the first bill always falls due, and the plan whose
# price is credited when the new one follows it.
PRICES = [(1, "basic monthly", Decimal("9.90"), 1, False, None), (2, "pro monthly", Decimal("19.90"), 1, False, None),
          (3, "pro annual", Decimal("199.00"), 12, True, 1)]
ANNUAL_PLAN, PAYING = 3, (1, 2, 3)
TRIAL, CHURN = 0, 4
YEAR_END, LOG_END = dt.date(2020, 12, 31), dt.date(2021, 4, 30)

ORDER = ["start_date", "plan_id"]
COLUMNS = ["customer_id", "plan_id", "start_date"]


def plan_name(col: str = "plan_id") -> Column:
    mapping = F.create_map(*[x for k, v in PLAN_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, F.col(col).cast("int"))


def _changes(t: Tables) -> DataFrame:
    """Distinct plan changes, hash-partitioned by customer.

    Repeated rows are rare, so de-duplication hardly shrinks the log; placing
    rows by customer first lets the de-duplication and every later
    per-customer window share that one shuffle.
    """
    return t.plan_changes.select(*COLUMNS).repartition("customer_id").distinct()


def _sequenced(changes: DataFrame) -> DataFrame:
    """Add step number, previous plan and next start date per customer."""
    return (transitions(changes, "customer_id", ORDER, "plan_id")
            .withColumnsRenamed({"prev_plan_id": "prev_plan", "next_start_date": "next_start"}))


def customer_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's plan history as one line: ``plan on date -> plan on date``."""
    rows = _changes(Tables(spark, root)).filter(plan_name().isNotNull())
    text = F.concat(plan_name(), F.lit(" on "), F.date_format("start_date", "yyyy-MM-dd"))
    return ordered_list(rows, ["customer_id"], text, ORDER, " -> ", "journey")


def churn_overview(spark: SparkSession, root: str) -> DataFrame:
    """Customers, customers who ever churned, and those who churned straight after trial."""
    seq = _sequenced(_changes(Tables(spark, root)))
    per = seq.groupBy("customer_id").agg(
        F.bool_or(F.col("plan_id") == CHURN).alias("churned"),
        F.bool_or((F.col("step") == 2) & (F.col("plan_id") == CHURN)).alias("after_trial"))
    return per.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if("churned").alias("churned_customers"),
        ratio(F.count_if("churned"), F.count(F.lit(1)), 1, percent=True).alias("churn_pct"),
        F.count_if("after_trial").alias("churned_after_trial"),
        ratio(F.count_if("after_trial"), F.count(F.lit(1)), 0, percent=True).alias("churned_after_trial_pct"))


def monthly_trials(spark: SparkSession, root: str) -> DataFrame:
    """Trial starts per calendar month."""
    trials = _changes(Tables(spark, root)).filter(F.col("plan_id") == TRIAL)
    return (trials.groupBy(F.trunc("start_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trial_starts")))


def plan_starts_after(spark: SparkSession, root: str, after: dt.date = YEAR_END) -> DataFrame:
    """Plan starts dated after ``after``, per plan."""
    rows = _changes(Tables(spark, root)).filter(F.col("start_date") > F.lit(after))
    return (rows.withColumn("plan_name", plan_name()).filter(F.col("plan_name").isNotNull())
            .groupBy("plan_name").agg(F.count(F.lit(1)).alias("event_count")))


def _named_shares(per_customer: DataFrame, total: DataFrame) -> DataFrame:
    counted = (per_customer.withColumn("plan_name", plan_name()).filter(F.col("plan_name").isNotNull())
               .groupBy("plan_name").agg(F.count(F.lit(1)).alias("customer_count")))
    return (counted.crossJoin(F.broadcast(total))
            .select("plan_name", "customer_count", ratio("customer_count", "_all", 1, percent=True).alias("pct")))


def second_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """The plan customers move to right after their first row, as counts and shares."""
    changes = _changes(Tables(spark, root))
    second = _sequenced(changes).filter(F.col("step") == 2)
    total = changes.agg(F.count_distinct("customer_id").alias("_all"))
    return _named_shares(second, total)


def plan_mix_at(spark: SparkSession, root: str, at: dt.date = YEAR_END) -> DataFrame:
    """The plan each customer held on ``at``, among customers started by then."""
    latest = state_as_of(_changes(Tables(spark, root)), "customer_id", ORDER, "plan_id", at)
    total = latest.agg(F.count(F.lit(1)).alias("_all"))
    return _named_shares(latest, total)


def _days_to_annual(changes: DataFrame) -> DataFrame:
    return time_to_event(changes, "customer_id", "start_date", F.col("plan_id") == ANNUAL_PLAN)


def annual_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """Customers starting the annual plan in 2020, and mean days from joining to annual."""
    annual = _days_to_annual(_changes(Tables(spark, root)))
    in_2020 = F.year("start_date") == 2020
    return annual.agg(
        F.count_distinct(F.when(in_2020, F.col("customer_id"))).alias("upgraded_to_annual_2020"),
        ratio(F.sum("days"), F.count("days"), 1).alias("avg_days_to_annual"))


def days_to_annual_buckets(spark: SparkSession, root: str, width: int = 30) -> DataFrame:
    """Days from joining to the annual plan in ``width``-day buckets."""
    buckets = histogram(_days_to_annual(_changes(Tables(spark, root))), "days", width, places=1)
    return buckets.select(F.col("bucket_start").alias("period_start_day"), F.col("bucket_end").alias("period_end_day"),
                          F.col("count").alias("customer_count"), F.col("mean").alias("avg_days_in_period"))


def downgrades(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Changes from pro monthly straight to basic monthly during ``year``."""
    seq = _sequenced(_changes(Tables(spark, root)))
    hit = (F.col("plan_id") == 1) & (F.col("prev_plan") == 2) & (F.year("start_date") == year)
    return seq.agg(F.count_if(hit).alias("downgrades_2020"))


# --- billing ----------------------------------------------------------------------------

PAYMENT_SCHEMA = "customer_id bigint, plan_id smallint, plan_name string, payment_date date, amount decimal(6,2), payment_order int"


def price_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRICES, PLANS)


def payments_frame(changes: DataFrame, through: dt.date = YEAR_END) -> DataFrame:
    """Expand plan changes into dated, priced, numbered payments up to ``through``.

    After a short month, monthly bills keep its last day (31 Jan, 29 Feb, 29 Mar).  The annual plan bills
    once, less one basic month when bought straight after basic monthly.
    """
    once = price_table(changes.sparkSession).withColumn("months", F.when(F.col("months") < 12, F.col("months")))
    return _typed(billing_schedule(changes, once, through))


def _typed(bills: DataFrame) -> DataFrame:
    return bills.to(bills.sparkSession.createDataFrame([], PAYMENT_SCHEMA).schema)


def payments(spark: SparkSession, root: str, out: str | None = None, version: str | None = None) -> DataFrame:
    """Build the 2020 payments table, write it under a declared schema, and return it.

    Payments with a NULL go to ``payments_2020_incomplete`` instead.
    """
    return _written(payments_frame(Tables(spark, root).plan_changes), out, "payments_2020", version)


def _written(bills: DataFrame, out: str | None, name: str, version: str | None = None) -> DataFrame:
    spark = bills.sparkSession
    out, version = out or output_root(spark), version or new_version()
    missing = quality.any_null(bills.columns)
    write_table(bills.filter(missing), out, name + "_incomplete", version)
    return spark.read.parquet(write_table(bills.filter(~missing), out, name, version))


def billing_run(spark: SparkSession, root: str, plans: DataFrame | None = None, through: dt.date = LOG_END, month_end: str = "anchor",
                out: str | None = None) -> DataFrame:
    """Bill the whole plan log with the prices of ``plans``, renewals included; write and return the payments.

    ``month_end`` is explained at ``billing_schedule``.  Payments with a NULL go to ``payments_incomplete``.
    """
    plans = price_table(spark) if plans is None else plans
    return _written(_typed(billing_schedule(Tables(spark, root).plan_changes, plans, through, month_end)), out, "payments")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Billed revenue, paying customers and annual bookings per month of 2020."""
    paid = payments_frame(Tables(spark, root).plan_changes)
    return (paid.groupBy(F.trunc("payment_date", "month").alias("month_start"))
            .agg(F.count_distinct("customer_id").alias("paying_customers"),
                 F.sum("amount").cast("decimal(16,2)").alias("revenue"),
                 F.coalesce(F.sum(F.when(F.col("plan_id") == ANNUAL_PLAN, F.col("amount"))),
                            F.lit(0)).cast("decimal(16,2)").alias("annual_revenue")))


def revenue_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """2020 billed revenue by signup cohort (month of a customer's first row) and months since signup.

    Returns ``cohort_month, month_number, paying_customers, revenue``; revenue
    over all rows adds up to the payments table's total.
    """
    changes = _changes(Tables(spark, root))
    cohorts = changes.groupBy("customer_id").agg(F.trunc(F.min("start_date"), "month").alias("cohort_month"))
    paid = payments_frame(changes).join(cohorts, "customer_id")
    month = F.trunc("payment_date", "month")
    offset = ((F.year(month) - F.year("cohort_month")) * 12 + F.month(month) - F.month("cohort_month")).cast("int")
    return (paid.groupBy("cohort_month", offset.alias("month_number"))
            .agg(F.count_distinct("customer_id").alias("paying_customers"),
                 F.sum("amount").cast("decimal(16,2)").alias("revenue")))


# --- month by month -----------------------------------------------------------------------

def _held(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers' moves between plans from month end to month end, and customers per plan at every month end."""
    moves = monthly_moves(changes, "customer_id", ORDER, "plan_id")
    step = {f"plan_{k}": F.col("keys") * ((F.col("after") == k).cast("int") - F.coalesce((F.col("before") == k).cast("int"), F.lit(0)))
            for k in PLAN_NAMES}
    return moves, running_months(moves.select("month_start", *[c.alias(n) for n, c in step.items()]), calendar(changes, "start_date"), list(step))


def _pct(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per month: plan mix at its end, churn of the customers who paid before it, conversion of its trials."""
    changes = _changes(Tables(spark, root))
    moves, held = _held(changes)
    churned = moves.filter(F.col("before").isin(*PAYING) & (F.col("after") == CHURN)).groupBy("month_start").agg(F.sum("keys").alias("churned"))
    second = F.lead("plan_id").over(Window.partitionBy("customer_id").orderBy(*ORDER))
    first = _sequenced(changes).withColumn("_second", second).filter((F.col("step") == 1) & (F.col("plan_id") == TRIAL))
    trials = first.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count("*").alias("trials"), F.count_if(F.col("_second").isin(*PAYING)).alias("converted"))
    paying = F.col("plan_1") + F.col("plan_2") + F.col("plan_3")
    months = held.withColumn("paying_before", F.coalesce(F.lag(paying).over(Window.orderBy("month_start")), F.lit(0)))
    months = months.join(churned, "month_start", "left").join(trials, "month_start", "left").fillna(0, ["churned", "trials", "converted"])
    return months.select("month_start", F.col("plan_0").alias("on_trial"), F.col("plan_1").alias("on_basic"), F.col("plan_2").alias("on_pro"),
                         F.col("plan_3").alias("on_annual"), "paying_before", "churned", _pct("churned", "paying_before").alias("churn_pct"),
                         "trials", "converted", _pct("converted", "trials").alias("conversion_pct"))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recurring revenue: what it was, what was won, expanded, reduced and lost, and what it became.

    An annual plan counts with a twelfth of its price.
    """
    moves, held = _held(_changes(Tables(spark, root)))
    value = {k: float(price) / months for k, _, price, months, _, _ in PRICES}

    def worth(plan: str) -> Column:
        return sum((F.when(F.col(plan) == k, v).otherwise(0.0) for k, v in value.items()), F.lit(0.0))

    was, now = worth("before"), worth("after")
    rise, fall = F.col("keys") * (now - was), F.col("keys") * (was - now)
    changed = moves.groupBy("month_start").agg(
        F.sum(F.when((was == 0) & (now > 0), rise).otherwise(0.0)).alias("won"), F.sum(F.when((was > 0) & (now > was), rise).otherwise(0.0)).alias("expanded"),
        F.sum(F.when((now > 0) & (now < was), fall).otherwise(0.0)).alias("reduced"), F.sum(F.when((now == 0) & (was > 0), fall).otherwise(0.0)).alias("lost"))
    closing = sum((F.col(f"plan_{k}") * v for k, v in value.items()), F.lit(0.0))
    months = held.withColumn("closing", closing).withColumn("customers", F.col("plan_1") + F.col("plan_2") + F.col("plan_3"))
    months = months.withColumn("opening", F.coalesce(F.lag("closing").over(Window.orderBy("month_start")), F.lit(0.0)))
    return months.join(changed, "month_start", "left").fillna(0.0, ["won", "expanded", "reduced", "lost"]).select(
        "month_start", "opening", "won", "expanded", "reduced", "lost", "closing", "customers")


# --- audit ----------------------------------------------------------------------------

AUDIT_RULES = ["not_null", "unknown_plan", quality.REPEATED, "same_day", "first_not_trial", "after_churn"]


def audit_changes(changes: DataFrame) -> DataFrame:
    grouped = quality.audit_sequence(quality.group_copies(changes.select(*COLUMNS)), "customer_id", "start_date")
    by_customer = Window.partitionBy("customer_id")
    ordered = by_customer.orderBy(*ORDER)
    grouped = (grouped.withColumn("_first", F.row_number().over(ordered) == 1)
               .withColumn("_churned", F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(by_customer)))
    rules = {
        "not_null": quality.any_null(COLUMNS),
        "unknown_plan": ~F.col("plan_id").between(0, 4),
        "same_day": F.col("repeated_time"),
        "first_not_trial": F.col("_first") & (F.col("plan_id") != TRIAL),
        "after_churn": F.col("start_date") > F.col("_churned"),
    }
    return quality.flag_rules(grouped, rules).drop("repeated_time", "_first", "_churned")


def load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit the plan change log; write the clean log and the quarantine; return the counts."""
    out = out or output_root(spark)
    version = "audit-" + input_version(spark, root)
    flagged = quality.write_audited(audit_changes(Tables(spark, root).plan_changes), COLUMNS, out, "plan_changes", version)
    return quality.violation_counts(flagged, AUDIT_RULES,
                                    distinct_rules=["same_day", "first_not_trial", "after_churn"])


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns; tests compare every query with its statement.

_PLAN_NAME_SQL = ("CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' "
                  "WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END")
_SEQ_SQL = """c AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes),
s AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step,
             lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan
      FROM c)"""

CUSTOMER_JOURNEYS_SQL = f"""WITH {_SEQ_SQL}
SELECT customer_id, string_agg({_PLAN_NAME_SQL} || ' on ' || strftime(start_date, '%Y-%m-%d'), ' -> '
                               ORDER BY start_date, plan_id) AS journey
FROM s WHERE plan_id BETWEEN 0 AND 4 GROUP BY customer_id"""

CHURN_OVERVIEW_SQL = f"""WITH {_SEQ_SQL},
per AS (SELECT customer_id, bool_or(plan_id = 4) AS churned, bool_or(step = 2 AND plan_id = 4) AS after_trial
        FROM s GROUP BY 1)
SELECT count(*) AS total_customers, count_if(churned) AS churned_customers,
       {sql_ratio('count_if(churned)', 'count(*)', 1, percent=True)} AS churn_pct,
       count_if(after_trial) AS churned_after_trial,
       {sql_ratio('count_if(after_trial)', 'count(*)', 0, percent=True)} AS churned_after_trial_pct
FROM per"""

MONTHLY_TRIALS_SQL = f"""WITH {_SEQ_SQL}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS trial_starts
FROM s WHERE plan_id = 0 GROUP BY 1"""

PLAN_STARTS_AFTER_2020_SQL = f"""WITH {_SEQ_SQL}
SELECT {_PLAN_NAME_SQL} AS plan_name, count(*) AS event_count FROM s
WHERE start_date > DATE '2020-12-31' AND plan_id BETWEEN 0 AND 4 GROUP BY 1"""

SECOND_PLAN_MIX_SQL = f"""WITH {_SEQ_SQL}
SELECT {_PLAN_NAME_SQL} AS plan_name, count(*) AS customer_count,
       {sql_ratio('count(*)', '(SELECT count(DISTINCT customer_id) FROM c)', 1, percent=True)} AS pct
FROM s WHERE step = 2 AND plan_id BETWEEN 0 AND 4 GROUP BY 1"""

PLAN_MIX_AT_YEAR_END_SQL = f"""WITH {_SEQ_SQL},
latest AS (SELECT customer_id, arg_max(plan_id, start_date * 10 + plan_id) AS plan_id FROM (
             SELECT customer_id, plan_id, CAST(date_diff('day', DATE '1970-01-01', start_date) AS BIGINT) AS start_date
             FROM c WHERE start_date <= DATE '2020-12-31') GROUP BY 1)
SELECT {_PLAN_NAME_SQL} AS plan_name, count(*) AS customer_count,
       {sql_ratio('count(*)', '(SELECT count(*) FROM latest)', 1, percent=True)} AS pct
FROM latest WHERE plan_id BETWEEN 0 AND 4 GROUP BY 1"""

_ANNUAL_SQL = _SEQ_SQL + """,
a AS (SELECT customer_id, start_date,
             date_diff('day', min(start_date) OVER (PARTITION BY customer_id), start_date) AS days, plan_id
      FROM c)"""

ANNUAL_UPGRADES_SQL = f"""WITH {_ANNUAL_SQL}
SELECT count(DISTINCT CASE WHEN year(start_date) = 2020 THEN customer_id END) AS upgraded_to_annual_2020,
       {sql_ratio('sum(days)', 'count(days)', 1)} AS avg_days_to_annual
FROM a WHERE plan_id = 3"""

DAYS_TO_ANNUAL_BUCKETS_SQL = f"""WITH {_ANNUAL_SQL}
SELECT CAST(days // 30 * 30 AS INTEGER) AS period_start_day, CAST(days // 30 * 30 + 30 AS INTEGER) AS period_end_day,
       count(*) AS customer_count, {sql_ratio('sum(days)', 'count(*)', 1)} AS avg_days_in_period
FROM a WHERE plan_id = 3 GROUP BY days // 30"""

DOWNGRADES_2020_SQL = f"""WITH {_SEQ_SQL}
SELECT count_if(plan_id = 1 AND prev_plan = 2 AND year(start_date) = 2020) AS downgrades_2020 FROM s"""

LOAD_AUDIT_SQL = """WITH raw AS (SELECT * FROM plan_changes),
d AS (SELECT DISTINCT * FROM raw),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step,
                  count(*) OVER (PARTITION BY customer_id, start_date) AS same_day,
                  min(CASE WHEN plan_id = 4 THEN start_date END) OVER (PARTITION BY customer_id) AS churned
           FROM d)
SELECT 'not_null' AS rule, count_if(customer_id IS NULL OR plan_id IS NULL OR start_date IS NULL) AS violations FROM raw
UNION ALL SELECT 'unknown_plan', count_if(plan_id NOT BETWEEN 0 AND 4) FROM raw
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM raw) - (SELECT count(*) FROM d)
UNION ALL SELECT 'same_day', count_if(same_day > 1) FROM ranked
UNION ALL SELECT 'first_not_trial', count_if(step = 1 AND plan_id <> 0) FROM ranked
UNION ALL SELECT 'after_churn', count_if(start_date > churned) FROM ranked"""

# Payments: the k-th monthly date keeps the start's day, clamped by the shortest month passed so far.
_PAYMENTS_SQL = """c AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes WHERE start_date <= DATE '2020-12-31'),
s AS (SELECT *, lag(plan_id) OVER w AS prev_plan, lead(start_date) OVER w AS next_start FROM c
      WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
m AS (SELECT customer_id, plan_id, start_date,
             least(coalesce(next_start - 1, DATE '2020-12-31'), DATE '2020-12-31') AS last_allowed
      FROM s WHERE plan_id IN (1, 2)),
k AS (SELECT m.*, unnest(range(0, 25)) AS k FROM m),
d AS (SELECT customer_id, plan_id, last_allowed,
             CASE WHEN k = 0 THEN start_date
                  ELSE make_date(year(start_date + to_months(k)), month(start_date + to_months(k)),
                                 least(day(start_date), list_min(list_transform(range(1, k + 1),
                                       lambda i: day(last_day(start_date + to_months(i))))))) END AS payment_date
      FROM k),
paid AS (SELECT customer_id, plan_id, payment_date,
                CASE plan_id WHEN 1 THEN CAST(9.90 AS DECIMAL(6, 2)) ELSE CAST(19.90 AS DECIMAL(6, 2)) END AS amount
         FROM d WHERE payment_date <= last_allowed
         UNION ALL
         SELECT customer_id, plan_id, start_date,
                CASE WHEN prev_plan = 1 THEN CAST(189.10 AS DECIMAL(6, 2)) ELSE CAST(199.00 AS DECIMAL(6, 2)) END
         FROM s WHERE plan_id = 3),
payments AS (SELECT customer_id, CAST(plan_id AS SMALLINT) AS plan_id, {name} AS plan_name, payment_date, amount,
                    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, plan_id) AS INTEGER)
                      AS payment_order
             FROM paid)""".replace("{name}", _PLAN_NAME_SQL)

PAYMENTS_SQL = f"WITH {_PAYMENTS_SQL} SELECT * FROM payments"

MONTHLY_REVENUE_SQL = f"""WITH {_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month_start, count(DISTINCT customer_id) AS paying_customers,
       CAST(sum(amount) AS DECIMAL(16, 2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN plan_id = 3 THEN amount END), 0) AS DECIMAL(16, 2)) AS annual_revenue
FROM payments GROUP BY 1"""

REVENUE_COHORTS_SQL = f"""WITH {_PAYMENTS_SQL},
cohorts AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
            FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes) GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(date_trunc('month', payment_date) AS DATE)) AS INTEGER)
         AS month_number,
       count(DISTINCT customer_id) AS paying_customers, CAST(sum(amount) AS DECIMAL(16, 2)) AS revenue
FROM payments JOIN cohorts USING (customer_id) GROUP BY 1, 2"""

# A customer's plan at the end of month m is that of the last row up to then; month 0 ends before the first row.
_MONTHS_SQL = """c AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c),
held AS (SELECT m.month_start, c.customer_id,
              arg_max(plan_id, (start_date, plan_id)) FILTER (WHERE start_date < m.month_start) AS was,
              arg_max(plan_id, (start_date, plan_id)) AS now
       FROM m JOIN c ON c.start_date <= last_day(m.month_start) GROUP BY ALL)"""

MONTHLY_METRICS_SQL = f"""WITH {_MONTHS_SQL},
mix AS (SELECT month_start, count_if(now = 0) AS on_trial, count_if(now = 1) AS on_basic, count_if(now = 2) AS on_pro, count_if(now = 3) AS on_annual,
               count_if(coalesce(was, 0) IN (1, 2, 3)) AS paying_before, count_if(coalesce(was, 0) IN (1, 2, 3) AND now = 4) AS churned FROM held GROUP BY 1),
s AS (SELECT *, row_number() OVER w AS step, lead(plan_id) OVER w AS next FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
t AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS trials, count_if(next IN (1, 2, 3)) AS converted
      FROM s WHERE step = 1 AND plan_id = 0 GROUP BY 1)
SELECT mix.*, 100.0::DOUBLE * churned / nullif(paying_before, 0) AS churn_pct, coalesce(trials, 0) AS trials, coalesce(converted, 0) AS converted,
       100.0::DOUBLE * converted / nullif(trials, 0) AS conversion_pct
FROM mix LEFT JOIN t USING (month_start)"""

REVENUE_BRIDGE_SQL = f"""WITH {_MONTHS_SQL},
v AS (SELECT month_start, CASE was WHEN 1 THEN 9.9::DOUBLE WHEN 2 THEN 19.9 WHEN 3 THEN 199.0 / 12 ELSE 0 END AS a,
             CASE now WHEN 1 THEN 9.9::DOUBLE WHEN 2 THEN 19.9 WHEN 3 THEN 199.0 / 12 ELSE 0 END AS b FROM held)
SELECT month_start, sum(a) AS opening, sum(CASE WHEN a = 0 THEN b ELSE 0 END) AS won, sum(CASE WHEN a > 0 AND b > a THEN b - a ELSE 0 END) AS expanded,
       sum(CASE WHEN b > 0 AND b < a THEN a - b ELSE 0 END) AS reduced, sum(CASE WHEN b = 0 THEN a ELSE 0 END) AS lost, sum(b) AS closing,
       count_if(b > 0) AS customers
FROM v GROUP BY 1"""

BILLING_RUN_SQL = f"""WITH c AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes WHERE start_date <= DATE '2021-04-30'),
s AS (SELECT *, lag(plan_id) OVER w AS prev_plan, least(coalesce(lead(start_date) OVER w - 1, DATE '2021-04-30'), DATE '2021-04-30') AS last_day
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
k AS (SELECT *, unnest(range(0, 400)) AS k FROM s WHERE plan_id IN (1, 2, 3)),
d AS (SELECT *, CAST(start_date + to_months(CAST(k * CASE plan_id WHEN 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE) AS payment_date FROM k)
SELECT customer_id, plan_id, {_PLAN_NAME_SQL} AS plan_name, payment_date,
       CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199.00 - CASE WHEN k = 0 AND prev_plan = 1 THEN 9.90 ELSE 0 END END AS DECIMAL(6, 2)) AS amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, plan_id) AS INTEGER) AS payment_order
FROM d WHERE payment_date <= last_day OR plan_id = 3 AND k = 0"""
