"""Weekly: a grocery chain's weekly sales feed and the 2020-06-15 packaging change.

The raw feed has text dates (``d/M/yy``) and a packed segment code.  It is
cleaned once (``clean``) into calendar fields and decoded attributes; every
report is an aggregate over the clean rows.  Before/after comparisons sum
sales over equal windows on either side of an anchor date, which belongs to
"after".  Sales stay ``decimal`` until a percentage is rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, sql_ratio, unscaled
from tillroll.operators.cleaning import decode_codes
from tillroll.operators.metrics import missing_values, weighted_mean
from tillroll.operators.temporal import add_calendar, before_after
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import input_version

ANCHOR = dt.date(2020, 6, 15)
SUM_TYPE = "decimal(24,2)"
# Segment codes: the last character gives the age band, the first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"


def clean_frame(raw: DataFrame) -> DataFrame:
    """Typed weekly rows; rows whose date does not parse have NULL ``week_date``."""
    cal = add_calendar(raw.withColumnRenamed("week_date", "_text"), "_text", "d/M/yy", "week_date")
    seg = F.col("segment")
    missing = seg.isNull() | (F.lower(F.trim(seg)) == "null")
    decoded = decode_codes(cal, seg, {"age_band": (F.right(seg, F.lit(1)), AGE_BANDS),
                                      "demographic": (F.left(seg, F.lit(1)), DEMOGRAPHICS)}, UNKNOWN, missing)
    return decoded.select(
        "week_date", "week_number", "month_number", "calendar_year", "region", "platform",
        F.when(missing, F.lit(UNKNOWN)).otherwise(seg).alias("segment"), "age_band", "demographic",
        "customer_type", "transactions", "sales",
        ratio(unscaled("sales", 2), "transactions", 2, num_scale=2).alias("avg_transaction"),
        "_text")


def _clean(t: Tables) -> DataFrame:
    return clean_frame(t.weekly_sales).filter(F.col("week_date").isNotNull()).drop("_text")


def clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the feed once into a stored table; quarantine unparsable dates; report non-Mondays.

    Writes ``weekly_clean``, ``weekly_unparsed`` (rows whose date did not
    parse) and ``weekly_not_monday`` (parsed dates that are not Mondays),
    and returns the stored clean rows.
    """
    out = out or output_root(spark)
    version = "clean-" + input_version(spark, root)
    frame = clean_frame(Tables(spark, root).weekly_sales)
    staged = spark.read.parquet(write_table(frame, out, "weekly_staged", version))
    write_table(staged.filter(F.col("week_date").isNull()), out, "weekly_unparsed", version)
    write_table(staged.filter(F.dayofweek("week_date") != 2).select("_text", "week_date").distinct(),
                out, "weekly_not_monday", version)
    path = write_table(staged.filter(F.col("week_date").isNotNull()).drop("_text"), out, "weekly_clean", version)
    return spark.read.parquet(path)


def weekdays(spark: SparkSession, root: str) -> DataFrame:
    """The weekdays on which the feed's dates fall."""
    return _clean(Tables(spark, root)).select(F.date_format("week_date", "EEEE").alias("day_of_week")).distinct()


def missing_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Week numbers 1 to 53 that occur in no year."""
    missing = missing_values(_clean(Tables(spark, root)), "week_number", 1, 53)
    return missing.select(F.col("week_number").cast("int"))


def yearly_transactions(spark: SparkSession, root: str) -> DataFrame:
    return (_clean(Tables(spark, root)).groupBy("calendar_year")
            .agg(F.sum("transactions").cast("long").alias("total_transactions")))


def region_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return (_clean(Tables(spark, root)).groupBy("region", "month_number")
            .agg(F.sum("sales").cast(SUM_TYPE).alias("total_sales")))


def platform_transactions(spark: SparkSession, root: str) -> DataFrame:
    return (Tables(spark, root).weekly_sales.groupBy("platform")
            .agg(F.sum("transactions").cast("long").alias("total_transactions")))


def platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Retail and Shopify shares of each month's sales."""
    df = _clean(Tables(spark, root)).withColumn("_c", unscaled("sales", 2))
    per = df.groupBy("calendar_year", "month_number").agg(
        F.sum("_c").alias("_all"),
        F.coalesce(F.sum(F.when(F.col("platform") == "Retail", F.col("_c"))), F.lit(0)).alias("_retail"),
        F.coalesce(F.sum(F.when(F.col("platform") == "Shopify", F.col("_c"))), F.lit(0)).alias("_shopify"))
    return per.select("calendar_year", "month_number",
                      ratio("_retail", "_all", 1, percent=True).alias("retail_pct"),
                      ratio("_shopify", "_all", 1, percent=True).alias("shopify_pct"))


def demographic_share(spark: SparkSession, root: str) -> DataFrame:
    """Each demographic's share of its year's sales."""
    df = _clean(Tables(spark, root)).withColumn("_c", unscaled("sales", 2))
    per = df.groupBy("calendar_year", "demographic").agg(F.sum("_c").alias("_s"))
    year = per.groupBy("calendar_year").agg(F.sum("_s").alias("_y"))
    return per.join(year, "calendar_year").select(
        "calendar_year", "demographic", ratio("_s", "_y", 1, percent=True).alias("pct_of_sales"))


def retail_age_demographic(spark: SparkSession, root: str) -> DataFrame:
    df = _clean(Tables(spark, root)).filter(
        (F.col("platform") == "Retail") & (F.col("age_band") != UNKNOWN) & (F.col("demographic") != UNKNOWN))
    return df.groupBy("age_band", "demographic").agg(F.sum("sales").cast(SUM_TYPE).alias("total_sales"))


def avg_transaction_methods(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the rows' average transaction against sales / transactions, per year and platform.

    The rows' averages have two places, so their mean is an exact ratio of
    hundredths; the weighted mean is a ratio of sums.
    """
    df = (_clean(Tables(spark, root)).withColumn("_avg_h", F.round(F.col("avg_transaction") * 100).cast("long"))
          .withColumn("_sales_h", unscaled("sales", 2)).withColumn("_one", F.when(F.col("_avg_h").isNotNull(), 1)))
    keys = ["calendar_year", "platform"]
    naive = weighted_mean(df, "_avg_h", "_one", keys, 2, total_scale=2, out="naive_avg_of_avg_transaction")
    weighted = weighted_mean(df, "_sales_h", "transactions", keys, 2, total_scale=2, out="correct_weighted_avg")
    return naive.join(weighted, keys)


def _pct_change(before: str = "before", after: str = "after"):
    return ratio(unscaled(F.col(after) - F.col(before), 2), unscaled(before, 2), 2, percent=True)


def _impact(spark: SparkSession, root: str, days: int) -> DataFrame:
    return before_after(_clean(Tables(spark, root)), "week_date", "sales", ANCHOR, days)


def impact_4w(spark: SparkSession, root: str) -> DataFrame:
    """Sales four weeks before and after the change, with the change and its percentage."""
    return _impact(spark, root, 28).select(
        F.col("before").cast(SUM_TYPE).alias("before_sales"), F.col("after").cast(SUM_TYPE).alias("after_sales"),
        (F.col("after") - F.col("before")).cast(SUM_TYPE).alias("change_amount"),
        _pct_change().alias("pct_change"))


def impact_12w(spark: SparkSession, root: str) -> DataFrame:
    """Sales twelve weeks before and after the change, with percentage change."""
    return _impact(spark, root, 84).select(
        F.col("before").cast(SUM_TYPE).alias("before_sales"), F.col("after").cast(SUM_TYPE).alias("after_sales"),
        _pct_change().alias("pct_change"))


def impact_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Twelve weeks either side of 15 June in every year."""
    df = _clean(Tables(spark, root))
    anchor = F.make_date(F.col("calendar_year"), F.lit(ANCHOR.month), F.lit(ANCHOR.day))
    per = before_after(df, "week_date", "sales", anchor, 84, by=["calendar_year"])
    return per.select("calendar_year", F.col("before").cast(SUM_TYPE).alias("before_sales"),
                      F.col("after").cast(SUM_TYPE).alias("after_sales"), _pct_change().alias("pct_change"))


ATTRIBUTES = ["region", "platform", "age_band", "demographic", "customer_type"]


def impact_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-week before/after change broken down by each attribute, in one pass.

    Each row is repeated once per attribute (``stack``) before a single
    aggregation, instead of scanning the table once per attribute.
    """
    df = _clean(Tables(spark, root))
    pairs = ", ".join(f"'{a}', {a}" for a in ATTRIBUTES)
    long = df.select("week_date", "sales", F.expr(f"stack({len(ATTRIBUTES)}, {pairs}) as (attribute, value)"))
    per = before_after(long, "week_date", "sales", ANCHOR, 84, by=["attribute", "value"])
    return per.select("attribute", "value", F.col("before").cast(SUM_TYPE).alias("before_sales"),
                      F.col("after").cast(SUM_TYPE).alias("after_sales"), _pct_change().alias("pct_change"))


def counterfactual_trend(spark: SparkSession, root: str, days: int = 84) -> DataFrame:
    """Per region, a least-squares weekly trend before the change against the weeks after.

    ``y`` is a week's total sales, ``x`` its distance from the anchor in
    weeks.  Slope and intercept come from five sums per region, so the fit is
    an ordinary aggregation.
    """
    df = _clean(Tables(spark, root))
    a = F.lit(ANCHOR)
    weeks = (df.filter((F.col("week_date") >= F.date_sub(a, days)) & (F.col("week_date") < F.date_add(a, days)))
             .groupBy("region", "week_date").agg(F.sum("sales").alias("sales"))
             .withColumn("y", F.col("sales").cast("double"))
             .withColumn("x", F.datediff("week_date", a) / 7.0)
             .withColumn("pre", F.col("week_date") < a))

    def pre(c):
        return F.when(F.col("pre"), c)

    def post(c):
        return F.when(~F.col("pre"), c)

    sums = weeks.groupBy("region").agg(
        F.count(pre(F.lit(1))).alias("n"), F.sum(pre(F.col("x"))).alias("sx"), F.sum(pre(F.col("y"))).alias("sy"),
        F.sum(pre(F.col("x") * F.col("x"))).alias("sxx"), F.sum(pre(F.col("x") * F.col("y"))).alias("sxy"),
        F.count(post(F.lit(1))).alias("n_after"), F.sum(post(F.col("x"))).alias("sx_after"),
        F.sum(post(F.col("sales"))).cast("double").alias("actual_after"))
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    fit = (sums.filter(F.col("n") >= 2).withColumn("b1", slope)
           .withColumn("b0", (F.col("sy") - F.col("b1") * F.col("sx")) / F.col("n"))
           .withColumn("predicted_after", F.col("n_after") * F.col("b0") + F.col("b1") * F.coalesce("sx_after", F.lit(0.0))))
    return fit.select("region", F.col("b1").alias("slope_per_week"), "predicted_after",
                      F.coalesce("actual_after", F.lit(0.0)).alias("actual_after"),
                      F.try_divide(F.lit(100.0) * (F.coalesce("actual_after", F.lit(0.0)) - F.col("predicted_after")),
                                   F.col("predicted_after")).alias("gap_pct"))


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns; tests compare every query with its statement.

_CLEAN_SQL = """parsed AS (
  SELECT *, try_cast(make_date(2000 + try_cast(split_part(week_date, '/', 3) AS INTEGER),
                               try_cast(split_part(week_date, '/', 2) AS INTEGER),
                               try_cast(split_part(week_date, '/', 1) AS INTEGER)) AS DATE) AS d
  FROM weekly_sales),
k AS (
  SELECT d AS week_date, CAST(ceil(dayofyear(d) / 7.0) AS INTEGER) AS week_number, CAST(month(d) AS INTEGER) AS month_number,
         CAST(year(d) AS INTEGER) AS calendar_year, region, platform,
         CASE WHEN segment IS NULL OR lower(trim(segment)) = 'null' THEN 'unknown' ELSE segment END AS segment,
         CASE WHEN segment IS NULL OR lower(trim(segment)) = 'null' THEN 'unknown'
              WHEN right(segment, 1) = '1' THEN 'Young Adults' WHEN right(segment, 1) = '2' THEN 'Middle Aged'
              WHEN right(segment, 1) IN ('3', '4') THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE WHEN segment IS NULL OR lower(trim(segment)) = 'null' THEN 'unknown'
              WHEN left(segment, 1) = 'C' THEN 'Couples' WHEN left(segment, 1) = 'F' THEN 'Families'
              ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales
  FROM parsed WHERE d IS NOT NULL)"""


def _pct_sql(before: str, after: str) -> str:
    return sql_ratio(f"CAST(({after} - {before}) * 100 AS HUGEINT)", f"CAST({before} * 100 AS HUGEINT)", 2,
                     percent=True)


CLEAN_SQL = f"""WITH {_CLEAN_SQL}
SELECT *, {sql_ratio('CAST(sales * 100 AS HUGEINT)', 'transactions', 2, num_scale=2)} AS avg_transaction FROM k"""

MISSING_WEEKS_SQL = f"""WITH {_CLEAN_SQL}
SELECT CAST(w AS INTEGER) AS week_number FROM range(1, 54) t(w) WHERE w NOT IN (SELECT week_number FROM k)"""

YEARLY_TRANSACTIONS_SQL = f"""WITH {_CLEAN_SQL}
SELECT calendar_year, CAST(sum(transactions) AS BIGINT) AS total_transactions FROM k GROUP BY 1"""

REGION_MONTH_SALES_SQL = f"""WITH {_CLEAN_SQL}
SELECT region, month_number, sum(sales) AS total_sales FROM k GROUP BY 1, 2"""

PLATFORM_TRANSACTIONS_SQL = """SELECT platform, CAST(sum(transactions) AS BIGINT) AS total_transactions
FROM weekly_sales GROUP BY 1"""

PLATFORM_MIX_SQL = f"""WITH {_CLEAN_SQL},
m AS (SELECT calendar_year, month_number, sum(sales) AS s, sum(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END) AS r,
             sum(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END) AS sh FROM k GROUP BY 1, 2)
SELECT calendar_year, month_number, {sql_ratio('CAST(r * 100 AS HUGEINT)', 'CAST(s * 100 AS HUGEINT)', 1, percent=True)} AS retail_pct,
       {sql_ratio('CAST(sh * 100 AS HUGEINT)', 'CAST(s * 100 AS HUGEINT)', 1, percent=True)} AS shopify_pct FROM m"""

DEMOGRAPHIC_SHARE_SQL = f"""WITH {_CLEAN_SQL},
m AS (SELECT calendar_year, demographic, sum(sales) AS s FROM k GROUP BY 1, 2)
SELECT calendar_year, demographic,
       {sql_ratio('CAST(s * 100 AS HUGEINT)', 'CAST(sum(s) OVER (PARTITION BY calendar_year) * 100 AS HUGEINT)', 1, percent=True)}
         AS pct_of_sales FROM m"""

RETAIL_AGE_DEMOGRAPHIC_SQL = f"""WITH {_CLEAN_SQL}
SELECT age_band, demographic, sum(sales) AS total_sales FROM k
WHERE platform = 'Retail' AND age_band <> 'unknown' AND demographic <> 'unknown' GROUP BY 1, 2"""

AVG_TRANSACTION_METHODS_SQL = f"""WITH {_CLEAN_SQL},
a AS (SELECT *, {sql_ratio('CAST(sales * 100 AS HUGEINT)', 'transactions', 2, num_scale=2)} AS avg_transaction FROM k)
SELECT calendar_year, platform,
       {sql_ratio('sum(CAST(round(avg_transaction * 100) AS BIGINT))', 'count(avg_transaction)', 2, num_scale=2)}
         AS naive_avg_of_avg_transaction,
       {sql_ratio('sum(CAST(sales * 100 AS HUGEINT))', 'sum(transactions)', 2, num_scale=2)} AS correct_weighted_avg
FROM a GROUP BY 1, 2"""

IMPACT_4W_SQL = f"""WITH {_CLEAN_SQL},
w AS (SELECT sum(CASE WHEN week_date < DATE '2020-06-15' THEN sales END) AS b,
             sum(CASE WHEN week_date >= DATE '2020-06-15' THEN sales END) AS a
      FROM k WHERE week_date >= DATE '2020-06-15' - INTERVAL 28 DAYS AND week_date < DATE '2020-06-15' + INTERVAL 28 DAYS)
SELECT CAST(b AS DECIMAL(24, 2)) AS before_sales, CAST(a AS DECIMAL(24, 2)) AS after_sales,
       CAST(a - b AS DECIMAL(24, 2)) AS change_amount, {_pct_sql('b', 'a')} AS pct_change FROM w"""

IMPACT_12W_SQL = f"""WITH {_CLEAN_SQL},
w AS (SELECT sum(CASE WHEN week_date < DATE '2020-06-15' THEN sales END) AS b,
             sum(CASE WHEN week_date >= DATE '2020-06-15' THEN sales END) AS a
      FROM k WHERE week_date >= DATE '2020-06-15' - INTERVAL 84 DAYS AND week_date < DATE '2020-06-15' + INTERVAL 84 DAYS)
SELECT CAST(b AS DECIMAL(24, 2)) AS before_sales, CAST(a AS DECIMAL(24, 2)) AS after_sales,
       {_pct_sql('b', 'a')} AS pct_change FROM w"""

IMPACT_YEARLY_SQL = f"""WITH {_CLEAN_SQL},
w AS (SELECT calendar_year, sum(CASE WHEN week_date < make_date(calendar_year, 6, 15) THEN sales END) AS b,
             sum(CASE WHEN week_date >= make_date(calendar_year, 6, 15) THEN sales END) AS a
      FROM k WHERE week_date >= make_date(calendar_year, 6, 15) - INTERVAL 84 DAYS
               AND week_date < make_date(calendar_year, 6, 15) + INTERVAL 84 DAYS GROUP BY 1)
SELECT calendar_year, CAST(b AS DECIMAL(24, 2)) AS before_sales, CAST(a AS DECIMAL(24, 2)) AS after_sales,
       {_pct_sql('b', 'a')} AS pct_change FROM w"""

IMPACT_BY_ATTRIBUTE_SQL = f"""WITH {_CLEAN_SQL},
long AS (SELECT week_date, sales, 'region' AS attribute, region AS value FROM k
         UNION ALL SELECT week_date, sales, 'platform', platform FROM k
         UNION ALL SELECT week_date, sales, 'age_band', age_band FROM k
         UNION ALL SELECT week_date, sales, 'demographic', demographic FROM k
         UNION ALL SELECT week_date, sales, 'customer_type', customer_type FROM k),
w AS (SELECT attribute, value, sum(CASE WHEN week_date < DATE '2020-06-15' THEN sales END) AS b,
             sum(CASE WHEN week_date >= DATE '2020-06-15' THEN sales END) AS a
      FROM long WHERE week_date >= DATE '2020-06-15' - INTERVAL 84 DAYS
                  AND week_date < DATE '2020-06-15' + INTERVAL 84 DAYS GROUP BY 1, 2)
SELECT attribute, value, CAST(b AS DECIMAL(24, 2)) AS before_sales, CAST(a AS DECIMAL(24, 2)) AS after_sales,
       {_pct_sql('b', 'a')} AS pct_change FROM w"""

COUNTERFACTUAL_TREND_SQL = f"""WITH {_CLEAN_SQL},
w AS (SELECT region, week_date, CAST(sum(sales) AS DOUBLE) AS y, date_diff('day', DATE '2020-06-15', week_date) / 7.0 AS x,
             week_date < DATE '2020-06-15' AS pre
      FROM k WHERE week_date >= DATE '2020-06-15' - INTERVAL 84 DAYS AND week_date < DATE '2020-06-15' + INTERVAL 84 DAYS
      GROUP BY region, week_date),
fit AS (SELECT region, regr_slope(y, x) AS b1, regr_intercept(y, x) AS b0 FROM w WHERE pre GROUP BY region
        HAVING count(*) >= 2),
post AS (SELECT region, count(*) AS n, coalesce(sum(x), 0) AS sx, coalesce(CAST(sum(y) AS DOUBLE), 0) AS actual
         FROM w WHERE NOT pre GROUP BY region)
SELECT fit.region, b1 AS slope_per_week, coalesce(post.n, 0) * b0 + b1 * coalesce(post.sx, 0) AS predicted_after,
       coalesce(post.actual, 0) AS actual_after,
       100 * (coalesce(post.actual, 0) - (coalesce(post.n, 0) * b0 + b1 * coalesce(post.sx, 0)))
         / (coalesce(post.n, 0) * b0 + b1 * coalesce(post.sx, 0)) AS gap_pct
FROM fit LEFT JOIN post USING (region)"""

WEEKDAYS_SQL = """SELECT DISTINCT dayname(d) AS day_of_week FROM (SELECT try_strptime(week_date, '%d/%m/%y') AS d FROM weekly_sales) WHERE d IS NOT NULL"""
