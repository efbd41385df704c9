"""Delivery: a pizza chain's order lines and runner assignments, captured as raw text.

Raw ``pizza_orders`` and ``runner_orders`` are read under all-nullable
schemas and cleaned into typed lines (``clean_orders``: topping id lists,
stable line ids) and typed runs (``clean_runs``: pickup times, distances,
durations, cancellation, wrong-year pickups repaired).  Delivered orders are
the clean runs without a cancellation.  Repeated raw lines are separate
pizzas and are never de-duplicated.

The standard menu (pizza names, recipes, topping names) is a fixed lookup.
Ingredient queries also take a menu of their own, as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, sql_ratio, unscaled
from tillroll.functions.text import parse_timestamp_ntz
from tillroll.operators.cleaning import (ROW_ID_BUCKETS, add_row_id, normalize_nulls, parse_id_lists, parse_measures,
                                        repair_timestamps)
from tillroll.operators.recipes import apply_modifiers
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import input_version

# The menu: pizza names, standard recipes (topping ids) and topping names.
PIZZA_NAMES = {1: "Meat Lovers", 2: "Vegetarian"}
RECIPES = {1: [1, 2, 3, 4, 5, 6], 2: [4, 5, 6, 7, 8, 9, 10, 11]}
TOPPING_NAMES = {1: "Ham", 2: "Salami", 3: "Chorizo", 4: "Mozzarella", 5: "Tomato Sauce", 6: "Onion",
                 7: "Peppers", 8: "Olives", 9: "Spinach", 10: "Basil", 11: "Garlic", 12: "Anchovy"}
# Prices per pizza and per extra topping, and runner pay per kilometre (in cents).
PRICE_MEAT_LOVERS, PRICE_OTHER, PRICE_EXTRA = 12, 10, 1
RUNNER_PAY_CENTS_PER_KM = 30

MICROS_PER_MINUTE = 60_000_000
DISTANCE_SCALE = 6       # distances are summed as whole millionths of a kilometre


def _lit_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _names(ids: Column) -> Column:
    """Topping ids to names, unknown ids dropped."""
    names = _lit_map(TOPPING_NAMES)
    return F.filter(F.transform(F.coalesce(ids, F.array().cast("array<int>")), lambda i: F.element_at(names, i)),
                    lambda n: n.isNotNull())


def _pizza_name() -> Column:
    return F.element_at(_lit_map(PIZZA_NAMES), F.col("pizza_id").cast("int"))


# --- cleaning ----------------------------------------------------------------------------

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]


def typed_lines(raw: DataFrame) -> DataFrame:
    """Order lines with topping id lists; lines without an order id drop out."""
    return parse_id_lists(raw.filter(F.col("order_id").isNotNull()), ["exclusions", "extras"]).select(*LINE_COLUMNS)


def clean_orders_frame(raw: DataFrame) -> DataFrame:
    """The typed lines with a ``row_id``, the same on every run; equal lines are interchangeable."""
    kept = raw.filter(F.col("order_id").isNotNull()).select(*LINE_COLUMNS)
    numbered = add_row_id(kept, "order_id", ["customer_id", "pizza_id", "order_time", "exclusions", "extras"])
    return parse_id_lists(numbered, ["exclusions", "extras"]).select("row_id", *LINE_COLUMNS)


def clean_runs_frame(raw_runs: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Typed runner assignments, with ``repaired`` marking pickups moved forward a year.

    A pickup earlier than the order's first line was typed with the previous
    year; one calendar year is added to it.
    """
    first_order = (raw_orders.filter(F.col("order_id").isNotNull())
                   .groupBy("order_id").agg(F.min("order_time").alias("_ordered")))
    runs = (raw_runs.filter(F.col("order_id").isNotNull())
            .transform(lambda df: normalize_nulls(df, ["pickup_time", "distance", "duration", "cancellation"]))
            .transform(lambda df: parse_measures(df, {"distance": "number", "duration": "int"},
                                                 {"distance": "distance_km", "duration": "duration_minutes"}))
            .select("order_id", "runner_id", parse_timestamp_ntz("pickup_time").alias("pickup_time"),
                    "distance_km", "duration_minutes", F.trim("cancellation").alias("cancellation")))
    joined = runs.join(first_order, "order_id", "left")
    repaired = repair_timestamps(joined, "pickup_time", F.col("pickup_time") < F.col("_ordered"), "1 YEAR",
                                 flag="repaired")
    return repaired.select("order_id", "runner_id", "pickup_time", "distance_km", "duration_minutes",
                           "cancellation", "repaired")


RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance_km", "duration_minutes", "cancellation"]


def _orders(t: Tables) -> DataFrame:
    return typed_lines(t.pizza_orders)


def _runs(t: Tables) -> DataFrame:
    return clean_runs_frame(t.runner_orders, t.pizza_orders).select(*RUN_COLUMNS)


def _delivered(t: Tables) -> DataFrame:
    return _runs(t).filter(F.col("cancellation").isNull())


def _delivered_orders(t: Tables, measure: str) -> DataFrame:
    """One row per delivered order that has the ``measure``, however often its run was entered."""
    return _delivered(t).groupBy("order_id").agg(F.min(measure).alias(measure)).filter(F.col(measure).isNotNull())


def _delivered_lines(t: Tables) -> DataFrame:
    ids = _delivered(t).select("order_id").distinct()
    return _orders(t).join(ids, "order_id", "left_semi")


def clean_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw order lines, write them, and return the written rows."""
    frame = clean_orders_frame(Tables(spark, root).pizza_orders)
    return spark.read.parquet(write_table(frame, out or output_root(spark), "clean_orders"))


def clean_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw runner assignments, write them with a repair report, and return the runs.

    Writes ``clean_runs`` and ``clean_runs_repairs`` (the number of pickups
    moved forward a year).
    """
    t = Tables(spark, root)
    out = out or output_root(spark)
    version = "runs-" + input_version(spark, root)
    staged = spark.read.parquet(write_table(clean_runs_frame(t.runner_orders, t.pizza_orders), out,
                                            "clean_runs_staged", version))
    write_table(staged.agg(F.count_if("repaired").alias("repaired_rows")), out, "clean_runs_repairs", version)
    return spark.read.parquet(write_table(staged.select(*RUN_COLUMNS), out, "clean_runs", version))


def refresh_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean orders and runs and write both tables; report rows written and pickups repaired.

    Each table is written as a version keyed by the input folder; a restart
    finds the versions that already committed and writes only the rest.
    """
    t = Tables(spark, root)
    out = out or output_root(spark)
    version = "refresh-" + input_version(spark, root)
    orders = spark.read.parquet(write_table(clean_orders_frame(t.pizza_orders), out, "clean_orders", version))
    runs = spark.read.parquet(write_table(clean_runs_frame(t.runner_orders, t.pizza_orders), out,
                                          "clean_runs_with_repairs", version))
    write_table(runs.select(*RUN_COLUMNS), out, "clean_runs", version)
    order_row = orders.agg(F.lit("clean_orders").alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                           F.lit(0).cast("long").alias("repaired_rows"))
    run_row = runs.agg(F.lit("clean_runs").alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                       F.count_if("repaired").alias("repaired_rows"))
    return order_row.unionByName(run_row)


# --- volumes and runners -----------------------------------------------------------------

def order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered and distinct orders."""
    return _orders(Tables(spark, root)).agg(F.count(F.lit(1)).alias("pizzas_ordered"),
                                            F.count_distinct("order_id").alias("unique_orders"))


def runner_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders assigned and delivered per runner, with the success rate."""
    runs = _runs(Tables(spark, root)).filter(F.col("runner_id").isNotNull())
    per = runs.groupBy("runner_id").agg(F.count(F.lit(1)).alias("total_assigned"),
                                        F.count_if(F.col("cancellation").isNull()).alias("successful"))
    return per.withColumn("success_pct", ratio("successful", "total_assigned", 1, percent=True))


def pizza_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pizzas per type, and ordered pizzas per customer and type."""
    t = Tables(spark, root)
    delivered = (_delivered_lines(t).withColumn("pizza_name", _pizza_name()).filter(F.col("pizza_name").isNotNull())
                 .groupBy("pizza_name").agg(F.count(F.lit(1)).alias("quantity"))
                 .select(F.lit("delivered").alias("scope"), F.lit(None).cast("bigint").alias("customer_id"),
                         "pizza_name", "quantity"))
    ordered = (_orders(t).withColumn("pizza_name", _pizza_name()).filter(F.col("pizza_name").isNotNull())
               .groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("quantity"))
               .select(F.lit("ordered").alias("scope"), "customer_id", "pizza_name", "quantity"))
    return delivered.unionByName(ordered)


def largest_order(spark: SparkSession, root: str) -> DataFrame:
    """The delivered order with the most pizzas, ties to the smallest order id."""
    t = Tables(spark, root)
    counts = _delivered_lines(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("pizza_count"))
    delivered = _delivered(t).select("order_id").distinct()
    all_orders = delivered.join(counts, "order_id", "left").fillna(0, ["pizza_count"])
    return all_orders.orderBy(F.col("pizza_count").desc(), "order_id").limit(1)


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: delivered pizzas with changes, without, and with both kinds."""
    lines = _delivered_lines(Tables(spark, root))
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return lines.groupBy("customer_id").agg(
        F.count_if(changed).alias("has_changes"), F.count_if(~changed).alias("no_changes"),
        F.count_if(F.col("exclusions").isNotNull() & F.col("extras").isNotNull()).alias("with_both"))


def order_timing(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas per hour of day and distinct orders per ISO weekday."""
    lines = _orders(Tables(spark, root)).filter(F.col("order_time").isNotNull())
    hours = (lines.groupBy(F.hour("order_time").alias("slot")).agg(F.count(F.lit(1)).alias("value"))
             .select(F.lit("hour").alias("grain"), "slot", F.lit(None).cast("string").alias("label"), "value"))
    days = (lines.groupBy((F.weekday("order_time") + 1).alias("slot"),
                          F.date_format("order_time", "EEEE").alias("label"))
            .agg(F.count_distinct("order_id").alias("value"))
            .select(F.lit("weekday").alias("grain"), "slot", "label", "value"))
    return hours.unionByName(days).select("grain", F.col("slot").cast("int"), "label", "value")


def _minutes_between(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes from order to pickup per runner, each order counted once."""
    t = Tables(spark, root)
    runs = (_delivered(t).filter(F.col("pickup_time").isNotNull() & F.col("runner_id").isNotNull())
            .select("order_id", "runner_id", "pickup_time").distinct())
    pairs = _orders(t).select("order_id", "order_time").distinct()
    joined = pairs.join(runs, "order_id").withColumn("_us", _minutes_between("order_time", "pickup_time"))
    return (joined.groupBy("runner_id").agg(F.sum("_us").alias("_us"), F.count("_us").alias("_n"))
            .select("runner_id", ratio("_us", F.col("_n") * MICROS_PER_MINUTE, 1).alias("avg_pickup_minutes")))


def prep_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean preparation minutes by the number of pizzas in a delivered order."""
    t = Tables(spark, root)
    sizes = _orders(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("pizza_count"), F.min("order_time").alias("_first"))
    per_order = (sizes.join(_delivered_orders(t, "pickup_time"), "order_id")
                 .withColumn("_us", _minutes_between("_first", "pickup_time")))
    return (per_order.groupBy("pizza_count").agg(F.sum("_us").alias("_us"), F.count("_us").alias("_n"))
            .select("pizza_count", ratio("_us", F.col("_n") * MICROS_PER_MINUTE, 1).alias("avg_prep_minutes")))


def _distance_units(col: str = "distance_km") -> Column:
    """A distance as whole millionths of a kilometre (exact for the typed decimals)."""
    return unscaled(F.col(col).cast("decimal(18,6)"), DISTANCE_SCALE)


def customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery distance per customer, each order counted once."""
    t = Tables(spark, root)
    pairs = _orders(t).select("order_id", "customer_id").distinct()
    joined = pairs.join(_delivered_orders(t, "distance_km"), "order_id")
    return (joined.groupBy("customer_id").agg(F.sum(_distance_units()).alias("_d"), F.count(F.lit(1)).alias("_n"))
            .select("customer_id", ratio("_d", "_n", 1, num_scale=DISTANCE_SCALE).alias("avg_distance_km")))


def _speed() -> Column:
    return ratio(_distance_units() * 60, F.col("duration_minutes"), 1, num_scale=DISTANCE_SCALE)


def speeds(spark: SparkSession, root: str) -> DataFrame:
    """Speed of every delivery and the spread of delivery durations."""
    runs = _delivered(Tables(spark, root))
    spread = runs.agg((F.max("duration_minutes") - F.min("duration_minutes")).cast("int").alias("duration_range_minutes"))
    return (runs.crossJoin(F.broadcast(spread))
            .select("runner_id", "order_id", "distance_km", "duration_minutes",
                    F.when(F.col("duration_minutes") != 0, _speed()).alias("speed_kmh"), "duration_range_minutes"))


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered order with its customer, runner, times, speed and pizza count."""
    t = Tables(spark, root)
    per_order = _orders(t).groupBy("order_id").agg(F.min("customer_id").alias("customer_id"),
                                                    F.min("order_time").alias("order_time"),
                                                    F.count(F.lit(1)).alias("total_pizzas"))
    return (_delivered(t).join(per_order, "order_id")
            .select("customer_id", "order_id", "runner_id", "order_time", "pickup_time",
                    ratio(_minutes_between("order_time", "pickup_time"), F.lit(MICROS_PER_MINUTE), 1)
                    .alias("order_to_pickup_minutes"),
                    F.col("duration_minutes").alias("delivery_duration_minutes"),
                    F.when(F.col("duration_minutes") != 0, _speed()).alias("avg_speed_kmh"),
                    "total_pizzas"))


def _first_ratings(t: Tables) -> DataFrame:
    """The valid rating entered first for each order."""
    valid = t.runner_ratings.filter(F.col("order_id").isNotNull() & F.col("rating").between(1, 5) & F.col("rated_at").isNotNull())
    return valid.groupBy("order_id").agg(F.min_by("rating", "rating_id").alias("rating"))


def rated_order_report(spark: SparkSession, root: str) -> DataFrame:
    """The delivered orders of ``order_report`` with the rating of each, NULL where nobody rated it."""
    report = order_report(spark, root).join(_first_ratings(Tables(spark, root)), "order_id", "left")
    return report.select("customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time", "order_to_pickup_minutes",
                         "delivery_duration_minutes", "avg_speed_kmh", "total_pizzas")


def runner_ratings_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, mean rating and mean speed per runner; each delivery counts once."""
    t = Tables(spark, root)
    speed = F.when(F.col("duration_minutes") != 0, F.col("distance_km") * 60 / F.col("duration_minutes"))
    runs = _delivered(t).filter(F.col("runner_id").isNotNull()).groupBy("runner_id", "order_id").agg(F.max(speed).alias("speed"))
    return (runs.join(_first_ratings(t), "order_id", "left").groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count("rating").alias("rated_deliveries"),
                 F.avg("rating").alias("avg_rating"), F.avg("speed").alias("avg_speed_kmh")))


# --- menu, labels and ingredients ---------------------------------------------------------

def topping_changes(spark: SparkSession, root: str) -> DataFrame:
    """How often each topping is added as an extra and how often excluded."""
    lines = _orders(Tables(spark, root))
    added = lines.select(F.explode(_names(F.col("extras"))).alias("topping_name"), F.lit(1).alias("a"), F.lit(0).alias("e"))
    removed = lines.select(F.explode(_names(F.col("exclusions"))).alias("topping_name"), F.lit(0).alias("a"), F.lit(1).alias("e"))
    return (added.unionByName(removed).groupBy("topping_name")
            .agg(F.sum("a").cast("long").alias("times_added"), F.sum("e").cast("long").alias("times_excluded")))


def order_labels_frame(lines: DataFrame) -> DataFrame:
    """``<pizza> - Exclude a, b - Extra c`` for every line of pizza 1 or 2."""
    ex = F.array_join(F.array_sort(_names(F.col("exclusions"))), ", ")
    extra = F.array_join(F.array_sort(_names(F.col("extras"))), ", ")
    label = F.concat(_pizza_name(),
                     F.when(ex != "", F.concat(F.lit(" - Exclude "), ex)).otherwise(F.lit("")),
                     F.when(extra != "", F.concat(F.lit(" - Extra "), extra)).otherwise(F.lit("")))
    return lines.filter(F.col("pizza_id").isin(*PIZZA_NAMES)).select("row_id", "order_id", label.alias("order_item_label"))


def order_labels(spark: SparkSession, root: str) -> DataFrame:
    """A readable label for every ordered pizza."""
    return order_labels_frame(clean_orders_frame(Tables(spark, root).pizza_orders))


def _with_ingredients(lines: DataFrame, menu: DataFrame | None) -> DataFrame:
    """Lines of the menu's pizzas with ``pizza_name`` and ``parts``, the toppings on them and how often."""
    menu = menu_frame(lines.sparkSession) if menu is None else menu
    pizzas = menu.select("pizza_id", "pizza_name").distinct()
    base = menu.select("pizza_id", "topping_id", F.lit(1).alias("quantity"))
    return apply_modifiers(lines.join(pizzas, "pizza_id"), base, "pizza_id", "topping_id", "exclusions", "extras")


def ingredient_lists(spark: SparkSession, root: str, menu: DataFrame | None = None) -> DataFrame:
    """Full ingredient list of every ordered pizza, doubled toppings marked ``2x``."""
    lines = _with_ingredients(clean_orders_frame(Tables(spark, root).pizza_orders), menu)
    named = F.transform("parts", lambda x: F.struct(F.element_at(_lit_map(TOPPING_NAMES), x["part"]).alias("name"), x["quantity"].alias("k")))
    counted = F.array_sort(F.filter(named, lambda x: x["name"].isNotNull()))
    text = F.transform(counted, lambda s: F.when(s["k"] > 1, F.concat(s["k"].cast("string"), F.lit("x"), s["name"]))
                       .otherwise(s["name"]))
    return lines.select("row_id", "order_id", F.concat("pizza_name", F.lit(": "), F.array_join(text, ", ")).alias("ingredient_list"))


def ingredient_usage(spark: SparkSession, root: str, menu: DataFrame | None = None) -> DataFrame:
    """Total quantity of each topping over all delivered pizzas."""
    lines = _with_ingredients(_delivered_lines(Tables(spark, root)), menu)
    used = lines.select(F.inline("parts")).groupBy("part").agg(F.sum("quantity").alias("total_quantity"))
    return used.select(F.element_at(_lit_map(TOPPING_NAMES), F.col("part")).alias("topping_name"), "total_quantity").filter("topping_name is not null")


def revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue at fixed prices, with extras, and net of runner pay per kilometre."""
    t = Tables(spark, root)
    lines = _delivered_lines(t).filter(F.col("pizza_id").isin(*PIZZA_NAMES))
    price = F.when(F.col("pizza_id") == 1, PRICE_MEAT_LOVERS).otherwise(PRICE_OTHER)
    sales = lines.agg(F.sum(price).cast("long").alias("base_revenue"),
                      F.sum(price + PRICE_EXTRA * F.coalesce(F.array_size("extras"), F.lit(0))).cast("long")
                      .alias("revenue_with_extras"))
    orders = lines.select("order_id").distinct()
    pay = (_delivered_orders(t, "distance_km").join(orders, "order_id", "left_semi")
           .agg(F.coalesce(F.sum(_distance_units()), F.lit(0)).alias("_km_units")))
    # runner pay in cents * 10^6 units = km units * 30
    pay_units = F.col("_km_units") * RUNNER_PAY_CENTS_PER_KM
    return sales.crossJoin(pay).select(
        "base_revenue", "revenue_with_extras",
        ratio(pay_units, F.lit(1), 2, num_scale=DISTANCE_SCALE + 2).alias("runner_pay"),
        ratio(F.col("base_revenue").cast("decimal(38,0)") * 10 ** (DISTANCE_SCALE + 2) - pay_units, F.lit(1), 2,
              num_scale=DISTANCE_SCALE + 2).alias("net_revenue"))


def menu_frame(spark: SparkSession) -> DataFrame:
    """The standard menu: one row per pizza and recipe topping id."""
    rows = [(pid, PIZZA_NAMES[pid], tid) for pid, toppings in RECIPES.items() for tid in toppings]
    return spark.createDataFrame(rows, "pizza_id bigint, pizza_name string, topping_id int")


def extended_menu(menu: DataFrame, new_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Append new pizzas to the menu and list every pizza's standard toppings.

    ``new_items`` has the menu's columns.  Each row also carries how many
    ordered lines the pizza has, so the listing shows which menu entries sell.
    """
    full = menu.unionByName(new_items.select(*menu.columns))
    ordered = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("lines_ordered"))
    names = _lit_map(TOPPING_NAMES)
    return (full.join(ordered, "pizza_id", "left")
            .select("pizza_id", "pizza_name", F.element_at(names, F.col("topping_id")).alias("topping_name"),
                    F.coalesce("lines_ordered", F.lit(0)).alias("lines_ordered")))


def runner_signups(spark: SparkSession, root: str) -> DataFrame:
    """Runner sign-ups per week (weeks start on Monday), from the runner register."""
    register = Tables(spark, root).runners.filter(F.col("registration_date").isNotNull())
    return (register.groupBy(F.date_trunc("week", F.col("registration_date")).cast("date").alias("week_start"))
            .agg(F.count_distinct("runner_id").alias("runners_signed_up")))


def payroll_frame(delivered: DataFrame, register: DataFrame) -> DataFrame:
    """Monthly deliveries, kilometres and pay per runner; a delivery entered twice counts once."""
    once = delivered.groupBy("runner_id", "order_id").agg(F.max("pickup_time").alias("picked"), F.max("distance_km").alias("km"))
    monthly = once.groupBy("runner_id", F.trunc("picked", "month").alias("month_start")).agg(
        F.count("*").alias("deliveries"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))
    known = register.select(F.col("runner_id").alias("_known")).distinct()
    return monthly.join(known, F.col("runner_id") == F.col("_known"), "left").select(
        "runner_id", "month_start", "deliveries", "distance_km", (F.col("distance_km") * RUNNER_PAY_CENTS_PER_KM / 100).alias("pay"),
        F.col("_known").isNotNull().alias("registered"))


def runner_payroll(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the payroll and, as ``unregistered_runners``, who delivers without being in the register."""
    t, out = Tables(spark, root), out or output_root(spark)
    written = spark.read.parquet(write_table(payroll_frame(_delivered(t), t.runners), out, "runner_payroll"))
    missing = written.filter("runner_id is not null and not registered").groupBy("runner_id").agg(F.sum("deliveries").alias("deliveries"))
    write_table(missing, out, "unregistered_runners")
    return written


RATING_SCHEMA = "rating_id bigint, order_id bigint, rating smallint, rated_at timestamp_ntz"


def load_ratings(ratings: DataFrame, delivered: DataFrame, out: str, version: str) -> DataFrame:
    """Check hand-entered runner ratings, write the accepted ones, and report them.

    ``ratings`` has ``rating_id, order_id, rating, rated_at``.  A rating is accepted when all fields are there, it is 1 to 5, the
    order was delivered, and no such rating of the order was entered before.  The others go to
    ``runner_ratings_rejected`` with the reasons.  Returns the accepted ones with the delivery's runner, distance and duration.
    """
    spark = ratings.sparkSession
    run = F.min(F.struct("runner_id", "distance_km", "duration_minutes")).alias("run")
    delivered = delivered.groupBy("order_id").agg(run).select("order_id", "run.*")
    valid = F.coalesce(F.col("rating").between(1, 5) & F.col("rated_at").isNotNull(), F.lit(False))
    first = ratings.filter(valid).groupBy("order_id").agg(F.min("rating_id").alias("_first"))
    checked = (ratings.join(first, "order_id", "left")
               .join(delivered.select("order_id", F.lit(True).alias("_delivered")), "order_id", "left"))
    reasons = F.filter(F.array(
        F.when(F.col("order_id").isNull() | F.col("rating").isNull() | F.col("rated_at").isNull(), F.lit("not_null")),
        F.when(~F.col("rating").between(1, 5), F.lit("rating_range")),
        F.when(F.col("order_id").isNotNull() & F.col("_delivered").isNull(), F.lit("not_delivered")),
        F.when(valid & (F.col("rating_id") > F.col("_first")), F.lit("rated_before"))), lambda x: x.isNotNull())
    columns = ["rating_id", "order_id", "rating", "rated_at"]
    stored = spark.read.parquet(write_table(checked.select(*columns, reasons.alias("reasons")), out, "runner_ratings_checked", version))
    accepted = stored.filter(F.size("reasons") == 0).select(*columns).to(spark.createDataFrame([], RATING_SCHEMA).schema)
    path = write_table(accepted, out, "runner_ratings", version)
    write_table(stored.filter(F.size("reasons") > 0), out, "runner_ratings_rejected", version)
    return spark.read.parquet(path).join(delivered, "order_id")


def ratings_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the ratings that staff typed in after deliveries."""
    t = Tables(spark, root)
    return load_ratings(t.runner_ratings, _delivered(t), out or output_root(spark), "ratings-" + input_version(spark, root))


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns; tests compare every query with its statement.


def _list_sql(col: str) -> str:
    parsed = (f"list_transform(list_filter(list_transform(string_split({col}, ','), lambda x: trim(x)), "
              f"lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS INTEGER))")
    return (f"CASE WHEN {col} IS NULL OR lower(trim({col})) IN ('', 'null', 'nan') OR len({parsed}) = 0 THEN NULL "
            f"ELSE {parsed} END")


def _null_token_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR lower(trim({col})) IN ('', 'null', 'nan') THEN NULL ELSE {col} END"


_TOPPING_NAME_SQL = ("CASE t WHEN 1 THEN 'Ham' WHEN 2 THEN 'Salami' WHEN 3 THEN 'Chorizo' WHEN 4 THEN 'Mozzarella' "
                     "WHEN 5 THEN 'Tomato Sauce' WHEN 6 THEN 'Onion' WHEN 7 THEN 'Peppers' WHEN 8 THEN 'Olives' "
                     "WHEN 9 THEN 'Spinach' WHEN 10 THEN 'Basil' WHEN 11 THEN 'Garlic' WHEN 12 THEN 'Anchovy' END")
_PIZZA_NAME_SQL = "CASE pizza_id WHEN 1 THEN 'Meat Lovers' WHEN 2 THEN 'Vegetarian' END"
_RECIPE_SQL = "CASE pizza_id WHEN 1 THEN [1, 2, 3, 4, 5, 6] WHEN 2 THEN [4, 5, 6, 7, 8, 9, 10, 11] ELSE [] END"

_CLEAN_SQL = f"""c AS (
  SELECT row_number() OVER (
           ORDER BY (order_id % {ROW_ID_BUCKETS} + {ROW_ID_BUCKETS}) % {ROW_ID_BUCKETS}, order_id, customer_id NULLS FIRST, pizza_id NULLS FIRST, order_time NULLS FIRST,
           exclusions NULLS FIRST, extras NULLS FIRST) AS row_id,
         order_id, customer_id, pizza_id, {_list_sql('exclusions')} AS exclusions, {_list_sql('extras')} AS extras,
         order_time
  FROM pizza_orders WHERE order_id IS NOT NULL),
first_order AS (SELECT order_id, min(order_time) AS ordered FROM pizza_orders WHERE order_id IS NOT NULL GROUP BY 1),
r0 AS (
  SELECT order_id, runner_id,
         try_strptime(trim({_null_token_sql('pickup_time')}), '%Y-%m-%d %H:%M:%S') AS pickup,
         try_cast(nullif(regexp_extract(regexp_replace({_null_token_sql('distance')}, '\\s+', '', 'g'),
                                        '^([0-9]+(\\.[0-9]*)?|\\.[0-9]+)', 1), '') AS DOUBLE) AS distance_km,
         try_cast(nullif(regexp_extract(trim({_null_token_sql('duration')}), '^([0-9]+)', 1), '') AS INTEGER)
           AS duration_minutes,
         trim({_null_token_sql('cancellation')}) AS cancellation
  FROM runner_orders WHERE order_id IS NOT NULL),
r AS (SELECT r0.order_id, r0.runner_id,
             CASE WHEN r0.pickup < f.ordered THEN r0.pickup + INTERVAL 1 YEAR ELSE r0.pickup END AS pickup_time,
             distance_km, duration_minutes, cancellation
      FROM r0 LEFT JOIN first_order f USING (order_id)),
d AS (SELECT * FROM r WHERE cancellation IS NULL),
dl AS (SELECT * FROM c WHERE order_id IN (SELECT order_id FROM d))"""

CLEAN_ORDERS_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM c"
CLEAN_RUNS_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM r"

REFRESH_RUN_SQL = f"""WITH {_CLEAN_SQL}
SELECT 'clean_orders' AS table_name, (SELECT count(*) FROM c) AS rows_written, CAST(0 AS BIGINT) AS repaired_rows
UNION ALL
SELECT 'clean_runs', (SELECT count(*) FROM r), (SELECT count_if(pickup < ordered) FROM r0 LEFT JOIN first_order USING (order_id))"""

ORDER_VOLUME_SQL = f"WITH {_CLEAN_SQL} SELECT count(*) AS pizzas_ordered, count(DISTINCT order_id) AS unique_orders FROM c"

RUNNER_PERFORMANCE_SQL = f"""WITH {_CLEAN_SQL}
SELECT runner_id, count(*) AS total_assigned, count_if(cancellation IS NULL) AS successful,
       {sql_ratio('count_if(cancellation IS NULL)', 'count(*)', 1, percent=True)} AS success_pct
FROM r WHERE runner_id IS NOT NULL GROUP BY 1"""

PIZZA_COUNTS_SQL = f"""WITH {_CLEAN_SQL}
SELECT 'delivered' AS scope, CAST(NULL AS BIGINT) AS customer_id, {_PIZZA_NAME_SQL} AS pizza_name, count(*) AS quantity
FROM dl WHERE pizza_id IN (1, 2) GROUP BY 3
UNION ALL
SELECT 'ordered', customer_id, {_PIZZA_NAME_SQL}, count(*) FROM c WHERE pizza_id IN (1, 2) GROUP BY 2, 3"""

LARGEST_ORDER_SQL = f"""WITH {_CLEAN_SQL}
SELECT o.order_id, count(c.order_id) AS pizza_count FROM (SELECT DISTINCT order_id FROM d) o
LEFT JOIN c USING (order_id) GROUP BY 1 ORDER BY pizza_count DESC, order_id LIMIT 1"""

CUSTOMER_CHANGES_SQL = f"""WITH {_CLEAN_SQL}
SELECT customer_id, count_if(exclusions IS NOT NULL OR extras IS NOT NULL) AS has_changes,
       count_if(exclusions IS NULL AND extras IS NULL) AS no_changes,
       count_if(exclusions IS NOT NULL AND extras IS NOT NULL) AS with_both
FROM dl GROUP BY 1"""

ORDER_TIMING_SQL = f"""WITH {_CLEAN_SQL}
SELECT 'hour' AS grain, CAST(hour(order_time) AS INTEGER) AS slot, CAST(NULL AS VARCHAR) AS label, count(*) AS value
FROM c WHERE order_time IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(order_time) AS INTEGER), dayname(order_time), count(DISTINCT order_id)
FROM c WHERE order_time IS NOT NULL GROUP BY 2, 3"""

PICKUP_MINUTES_SQL = f"""WITH {_CLEAN_SQL},
p AS (SELECT DISTINCT order_id, order_time FROM c),
j AS (SELECT d.runner_id, epoch_us(d.pickup_time) - epoch_us(p.order_time) AS us FROM p
      JOIN (SELECT DISTINCT order_id, runner_id, pickup_time FROM d) AS d USING (order_id)
      WHERE d.pickup_time IS NOT NULL AND d.runner_id IS NOT NULL)
SELECT runner_id, {sql_ratio('sum(us)', f'count(us) * {MICROS_PER_MINUTE}', 1)} AS avg_pickup_minutes FROM j GROUP BY 1"""

PREP_BY_ORDER_SIZE_SQL = f"""WITH {_CLEAN_SQL},
p AS (SELECT order_id, min(pickup_time) AS pickup_time FROM d GROUP BY 1 HAVING min(pickup_time) IS NOT NULL),
s AS (SELECT order_id, count(*) AS pizza_count, min(order_time) AS first_time FROM c GROUP BY 1),
o AS (SELECT pizza_count, epoch_us(pickup_time) - epoch_us(first_time) AS us FROM s JOIN p USING (order_id))
SELECT pizza_count, {sql_ratio('sum(us)', f'count(us) * {MICROS_PER_MINUTE}', 1)} AS avg_prep_minutes FROM o GROUP BY 1"""

CUSTOMER_DISTANCE_SQL = f"""WITH {_CLEAN_SQL},
p AS (SELECT DISTINCT order_id, customer_id FROM c)
SELECT customer_id, {sql_ratio('sum(CAST(CAST(distance_km AS DECIMAL(18, 6)) * 1000000 AS HUGEINT))', 'count(*)', 1,
                               num_scale=6)} AS avg_distance_km
FROM p JOIN (SELECT order_id, min(distance_km) AS distance_km FROM d GROUP BY 1) USING (order_id)
WHERE distance_km IS NOT NULL GROUP BY 1"""

_SPEED_SQL = sql_ratio("CAST(CAST(distance_km AS DECIMAL(18, 6)) * 1000000 AS HUGEINT) * 60", "duration_minutes", 1,
                       num_scale=6)

SPEEDS_SQL = f"""WITH {_CLEAN_SQL}
SELECT runner_id, order_id, distance_km, duration_minutes, {_SPEED_SQL} AS speed_kmh,
       CAST((SELECT max(duration_minutes) - min(duration_minutes) FROM d) AS INTEGER) AS duration_range_minutes
FROM d"""

ORDER_REPORT_SQL = f"""WITH {_CLEAN_SQL},
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS total_pizzas
      FROM c GROUP BY 1)
SELECT o.customer_id, d.order_id, d.runner_id, o.order_time, d.pickup_time,
       {sql_ratio('epoch_us(d.pickup_time) - epoch_us(o.order_time)', str(MICROS_PER_MINUTE), 1)} AS order_to_pickup_minutes,
       d.duration_minutes AS delivery_duration_minutes, {_SPEED_SQL} AS avg_speed_kmh, o.total_pizzas
FROM d JOIN o USING (order_id)"""

_RATINGS_SQL = """rated AS (SELECT order_id, arg_min(rating, rating_id) AS rating FROM runner_ratings
      WHERE order_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY 1)"""

RATED_ORDER_REPORT_SQL = f"""WITH report AS ({ORDER_REPORT_SQL}), {_RATINGS_SQL}
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time, order_to_pickup_minutes, delivery_duration_minutes,
       avg_speed_kmh, total_pizzas FROM report LEFT JOIN rated USING (order_id)"""

RUNNER_RATINGS_REPORT_SQL = f"""WITH {_CLEAN_SQL}, {_RATINGS_SQL},
runs AS (SELECT runner_id, order_id, max(CASE WHEN duration_minutes <> 0 THEN distance_km * 60 / duration_minutes END) AS speed
         FROM d WHERE runner_id IS NOT NULL GROUP BY 1, 2)
SELECT runner_id, count(*) AS deliveries, count(rating) AS rated_deliveries, avg(rating) AS avg_rating, avg(speed) AS avg_speed_kmh
FROM runs LEFT JOIN rated USING (order_id) GROUP BY 1"""

TOPPING_CHANGES_SQL = f"""WITH {_CLEAN_SQL},
x AS (SELECT unnest(extras) AS t, 1 AS a, 0 AS e FROM c UNION ALL SELECT unnest(exclusions), 0, 1 FROM c)
SELECT {_TOPPING_NAME_SQL} AS topping_name, CAST(sum(a) AS BIGINT) AS times_added, CAST(sum(e) AS BIGINT) AS times_excluded
FROM x WHERE t BETWEEN 1 AND 12 GROUP BY 1"""

_NAMES_SQL = "list_sort(list_filter(list_transform(coalesce({col}, []), lambda t: " + _TOPPING_NAME_SQL + "), lambda n: n IS NOT NULL))"

ORDER_LABELS_SQL = f"""WITH {_CLEAN_SQL},
n AS (SELECT row_id, order_id, pizza_id, array_to_string({_NAMES_SQL.format(col='exclusions')}, ', ') AS ex,
             array_to_string({_NAMES_SQL.format(col='extras')}, ', ') AS extra FROM c WHERE pizza_id IN (1, 2))
SELECT row_id, order_id, {_PIZZA_NAME_SQL} || CASE WHEN ex <> '' THEN ' - Exclude ' || ex ELSE '' END
       || CASE WHEN extra <> '' THEN ' - Extra ' || extra ELSE '' END AS order_item_label
FROM n"""

_INGREDIENTS_SQL = f"""ing AS (
  SELECT row_id, order_id, pizza_id, order_id IN (SELECT order_id FROM d) AS delivered,
         list_concat(list_filter({_RECIPE_SQL}, lambda t: NOT list_contains(coalesce(exclusions, []), t)),
                     list_filter(coalesce(extras, []), lambda t: t BETWEEN 1 AND 12)) AS ids
  FROM c WHERE pizza_id IN (1, 2))"""

INGREDIENT_LISTS_SQL = f"""WITH {_CLEAN_SQL}, {_INGREDIENTS_SQL},
x AS (SELECT row_id, order_id, pizza_id, unnest(ids) AS t FROM ing),
counted AS (SELECT row_id, order_id, pizza_id, {_TOPPING_NAME_SQL} AS name, count(*) AS k FROM x GROUP BY ALL)
SELECT ing.row_id, ing.order_id,
       {_PIZZA_NAME_SQL.replace('pizza_id', 'ing.pizza_id')} || ': ' || coalesce(string_agg(CASE WHEN k > 1 THEN k || 'x' || name ELSE name END, ', '
                                                        ORDER BY name), '') AS ingredient_list
FROM ing LEFT JOIN counted USING (row_id) GROUP BY ing.row_id, ing.order_id, ing.pizza_id"""

INGREDIENT_USAGE_SQL = f"""WITH {_CLEAN_SQL}, {_INGREDIENTS_SQL}
SELECT {_TOPPING_NAME_SQL} AS topping_name, count(*) AS total_quantity
FROM (SELECT unnest(ids) AS t FROM ing WHERE delivered) GROUP BY 1"""

REVENUE_SQL = f"""WITH {_CLEAN_SQL},
l AS (SELECT * FROM dl WHERE pizza_id IN (1, 2)),
pay AS (SELECT coalesce(sum(CAST(CAST(distance_km AS DECIMAL(18, 6)) * 1000000 AS HUGEINT)), 0) * 30 AS units
        FROM (SELECT order_id, min(distance_km) AS distance_km FROM d GROUP BY 1) WHERE order_id IN (SELECT order_id FROM l))
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS base_revenue,
       CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + coalesce(len(extras), 0)) AS BIGINT) AS revenue_with_extras,
       {sql_ratio('max(pay.units)', '1', 2, num_scale=8)} AS runner_pay,
       {sql_ratio('sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) * 100000000 - max(pay.units)', '1', 2, num_scale=8)}
         AS net_revenue
FROM l, pay"""

RUNNER_SIGNUPS_SQL = """SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, count(DISTINCT runner_id) AS runners_signed_up
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""

RUNNER_PAYROLL_SQL = f"""WITH {_CLEAN_SQL},
x AS (SELECT runner_id, order_id, max(pickup_time) AS picked, max(distance_km) AS km FROM d GROUP BY 1, 2)
SELECT runner_id, CAST(date_trunc('month', picked) AS DATE) AS month_start, count(*) AS deliveries, coalesce(sum(km), 0) AS distance_km,
       coalesce(sum(km), 0) * 0.3 AS pay, coalesce(runner_id IN (SELECT runner_id FROM runners), false) AS registered
FROM x GROUP BY 1, 2"""
