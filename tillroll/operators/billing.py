"""Bills that follow from a log of plan changes and a price table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.temporal import transitions

#: Columns of a price table.
PLANS = "plan_id smallint, plan_name string, price decimal(6,2), months int, prepaid boolean, credit_after smallint"


def billing_schedule(log: DataFrame, plans: DataFrame, through, month_end: str = "drift", key: str = "customer_id",
                     order: Sequence[str] = ("start_date", "plan_id")) -> DataFrame:
    """``key, plan_id, plan_name, payment_date, amount, payment_order``: all bills up to ``through``.

    A plan holds from its ``start_date`` to the day before the key's next row, or to ``through``.  In that time
    it is billed on its first day and every ``months`` months after, or once if ``months`` is NULL.  A ``prepaid``
    plan's first bill falls due even if the next plan starts on the same day.  The first bill is less the price
    of the plan ``credit_after`` if that was the plan before.  Plans that ``plans`` doesn't list are free.

    ``month_end`` decides about days that a month doesn't have.  ``anchor`` goes back to the first day of the month
    that has it (31 January, 28 February, 31 March); ``drift`` counts from the last bill (31 January, 28 February, 28 March).
    """
    if month_end not in ("anchor", "drift"):
        raise ValueError("month_end is 'anchor' or 'drift'")
    rows = log.select(key, *order).distinct().filter(F.col("start_date") <= F.lit(through))
    credit = plans.select(F.col("plan_id").alias("credit_after"), F.col("price").alias("_credit"))
    terms = transitions(rows, key, order, "plan_id").join(plans.join(credit, "credit_after", "left"), "plan_id")
    terms = terms.withColumn("_last", F.least(F.coalesce(F.date_sub("next_start_date", 1), F.lit(through)), F.lit(through)))
    step = F.coalesce("months", F.lit(1))
    more = F.when(F.col("months").isNull(), 0).otherwise(F.greatest(F.floor(F.months_between("_last", "start_date") / step) + 1, F.lit(0))).cast("int")
    nth = F.filter(F.sequence(F.lit(0), more), lambda k: k > 0)
    if month_end == "anchor":
        dates = F.concat(F.array("start_date"), F.transform(nth, lambda k: F.add_months("start_date", k * step)))
    else:
        dates = F.aggregate(nth, F.array("start_date"), lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), step))))
    bills = terms.select("*", F.posexplode(dates).alias("_nth", "payment_date"))
    bills = bills.filter((F.col("payment_date") <= F.col("_last")) | (F.col("prepaid") & (F.col("_nth") == 0)))
    credited = (F.col("_nth") == 0) & (F.col("prev_plan_id") == F.col("credit_after"))
    amount = F.col("price") - F.when(credited, F.col("_credit")).otherwise(0)
    number = F.row_number().over(Window.partitionBy(key).orderBy("payment_date", "plan_id"))
    return bills.select(key, "plan_id", "plan_name", "payment_date", amount.cast("decimal(6,2)").alias("amount"), number.alias("payment_order"))
