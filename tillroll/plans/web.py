"""Web: a coffee and tea web shop's clickstream, product funnels and campaigns.

``clickstream`` has one row per event of a visit (1 page view, 2 add to
cart, 3 purchase, 4 ad impression, 5 ad click).  ``web_users`` maps cookies
to users, ``page_hierarchy`` pages to products and ``campaigns`` gives
campaign periods (inclusive timestamps; overlapping campaigns both count).

Events are reduced to visits before anything is joined to users: one
crawler cookie carries about a tenth of all events, and aggregating first
turns its events into far fewer visit rows; adaptive execution then splits
whatever skew remains in the cookie join.  The page and campaign lookups are
fixed and tiny, so Spark broadcasts them from their scan statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, sql_ratio
from tillroll.operators import quality
from tillroll.operators.customers import attach_intervals, item_funnel
from tillroll.operators.metrics import exact_ratio_sum, top_n
from tillroll.operators.sketches import approx_distinct
from tillroll.sources import Tables, output_root, write_table
from tillroll.sources.sinks import input_version

# Event type codes and their names.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
VIEW, CART, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE = 12
EVENT_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]


def event_name(col: str = "event_type") -> Column:
    mapping = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, F.col(col))


def _is(kind: int) -> Column:
    return F.col("event_type") == kind


# --- event and page counts ------------------------------------------------------------------

def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of events of each type."""
    events = Tables(spark, root).clickstream.filter(F.col("event_type").isNotNull())
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
            .select("event_type", event_name().alias("event_name"), "event_count"))


def monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per calendar month of their first event."""
    visits = Tables(spark, root).clickstream.groupBy("visit_id").agg(F.min("event_time").alias("_start"))
    return (visits.filter(F.col("_start").isNotNull())
            .groupBy(F.trunc(F.to_date("_start"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("unique_visits")))


def visit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Share of visits that purchased, and of visits that viewed checkout without buying."""
    per = Tables(spark, root).clickstream.groupBy("visit_id").agg(
        F.bool_or(_is(PURCHASE)).alias("bought"),
        F.bool_or(_is(VIEW) & (F.col("page_id") == CHECKOUT_PAGE)).alias("checkout"))
    bought = F.coalesce(F.col("bought"), F.lit(False))
    checkout = F.coalesce(F.col("checkout"), F.lit(False))
    return per.agg(ratio(F.count_if(bought), F.count(F.lit(1)), 2, percent=True).alias("pct_visits_with_purchase"),
                   ratio(F.count_if(checkout & ~bought), F.count(F.lit(1)), 2, percent=True)
                   .alias("pct_checkout_no_purchase"))


def top_pages(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` pages with the most page views."""
    t = Tables(spark, root)
    views = t.clickstream.filter(_is(VIEW)).groupBy("page_id").agg(F.count(F.lit(1)).alias("view_count"))
    named = views.join(t.page_hierarchy.select("page_id", "page_name"), "page_id")
    return top_n(named, n, [F.col("view_count").desc(), F.col("page_id").asc()]).select("page_name", "view_count")


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Page views and cart adds per product category."""
    t = Tables(spark, root)
    pages = t.page_hierarchy.filter(F.col("product_category").isNotNull()).select("page_id", "product_category")
    per_page = t.clickstream.groupBy("page_id").agg(F.count_if(_is(VIEW)).alias("v"), F.count_if(_is(CART)).alias("c"))
    return (per_page.join(pages, "page_id").groupBy("product_category")
            .agg(F.sum("v").cast("long").alias("page_views"), F.sum("c").cast("long").alias("cart_adds")))


def top_purchased_products(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` products with the most cart-add events inside purchasing visits."""
    t = Tables(spark, root)
    buyers = t.clickstream.filter(_is(PURCHASE)).select("visit_id").distinct()
    products = t.page_hierarchy.filter(F.col("product_id").isNotNull()).select("page_id", "product_id", "page_name")
    carts = (t.clickstream.filter(_is(CART)).join(buyers, "visit_id", "left_semi")
             .groupBy("page_id").agg(F.count(F.lit(1)).alias("purchase_count")))
    per_product = (carts.join(products, "page_id").groupBy("product_id", "page_name")
                   .agg(F.sum("purchase_count").cast("long").alias("purchase_count")))
    return top_n(per_product, n, [F.col("purchase_count").desc(), F.col("product_id").asc()]) \
        .select(F.col("page_name").alias("product_name"), "purchase_count")


def top_paths(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most common page-view paths, with how many of those visits bought."""
    t = Tables(spark, root)
    names = t.page_hierarchy.select("page_id", "page_name")
    events = t.clickstream.join(names, "page_id", "left")
    step = F.when(_is(VIEW) & F.col("page_name").isNotNull(),
                  F.struct("sequence_number", "event_time", "page_name"))
    per_visit = events.groupBy("visit_id").agg(F.collect_list(step).alias("_steps"),
                                               F.bool_or(_is(PURCHASE)).alias("_bought"))
    paths = (per_visit.filter(F.size("_steps") > 0)
             .select(F.array_join(F.transform(F.array_sort("_steps"), lambda s: s["page_name"]), " > ").alias("path"),
                     F.coalesce("_bought", F.lit(False)).alias("_bought")))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("visits"), F.count_if("_bought").alias("buyers"))
    return top_n(counted, n, [F.col("visits").desc(), F.col("path").asc()])


def daily_unique_cookies_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cookies and visits per day, exact where counts are small."""
    events = Tables(spark, root).clickstream.filter(F.col("event_time").isNotNull()) \
        .withColumn("event_date", F.to_date("event_time"))
    out = approx_distinct(events, ["event_date"], ["cookie_id", "visit_id"])
    return out.select("event_date", F.col("approx_cookie_id").alias("approx_cookies"),
                      F.col("approx_visit_id").alias("approx_visits"))


# --- users -----------------------------------------------------------------------------------

def user_cookie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Number of users and the mean number of distinct active cookies per active user."""
    t = Tables(spark, root)
    users = t.web_users.select("user_id", "cookie_id").distinct()
    active = t.clickstream.select("cookie_id").distinct()
    per_user = users.join(active, "cookie_id", "left_semi").groupBy("user_id").agg(
        F.count_distinct("cookie_id").alias("cookies"))
    total = t.web_users.agg(F.count_distinct("user_id").alias("total_users"))
    mean = per_user.agg(ratio(F.sum("cookies"), F.count(F.lit(1)), 2).alias("avg_cookies_per_user"))
    return total.crossJoin(mean)


# --- product funnel ------------------------------------------------------------------------

def product_funnel_frame(events: DataFrame, pages: DataFrame) -> DataFrame:
    products = pages.filter(F.col("product_id").isNotNull()).select("page_id", "product_id")
    tagged = events.join(products, "page_id", "left")
    funnel = item_funnel(tagged, "visit_id", "product_id", "event_type", VIEW, CART, PURCHASE)
    names = pages.filter(F.col("product_id").isNotNull()).select(
        "product_id", F.col("page_name").alias("product_name"), "product_category")
    return (funnel.join(names, "product_id")
            .select("product_id", "product_name", "product_category", "views", "cart_adds", "abandoned", "purchases"))


def category_funnel_frame(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "cart_adds", "abandoned", "purchases")])


def _funnel(t: Tables) -> DataFrame:
    return product_funnel_frame(t.clickstream, t.page_hierarchy)


def product_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the per-product funnel table and return it."""
    frame = _funnel(Tables(spark, root))
    return spark.read.parquet(write_table(frame, out or output_root(spark), "product_funnel"))


def category_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the per-category funnel table and return it."""
    frame = category_funnel_frame(_funnel(Tables(spark, root)))
    return spark.read.parquet(write_table(frame, out or output_root(spark), "category_funnel"))


def _rate(num: str, den: str) -> Column:
    return ratio(num, den, 2, percent=True)


def funnel_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Leading product for views, cart adds, purchases, abandonment and view-to-purchase rates.

    The funnel is built once; its rows are unpivoted into one row per
    metric and product, and one window per metric picks the leader.  Rates
    are ranked by their exact quotient, not their rounded value; a rate with
    a zero denominator never leads.
    """
    funnel = _funnel(Tables(spark, root))

    def exact(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num).cast("decimal(38,18)") / F.col(den).cast("decimal(20,0)"))

    metrics = [
        ("Most Views", F.col("views").cast("decimal(38,18)"), F.col("views").cast("double")),
        ("Most Cart Adds", F.col("cart_adds").cast("decimal(38,18)"), F.col("cart_adds").cast("double")),
        ("Most Purchases", F.col("purchases").cast("decimal(38,18)"), F.col("purchases").cast("double")),
        ("Highest Abandonment Rate", exact("abandoned", "cart_adds"), _rate("abandoned", "cart_adds")),
        ("Highest View To Purchase Rate", exact("purchases", "views"), _rate("purchases", "views")),
    ]
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), key.cast("decimal(38,18)").alias("key"),
                                        value.alias("value")) for name, key, value in metrics]))
    scored = funnel.select("product_id", "product_name", rows.alias("m")).select("product_id", "product_name", "m.*")
    best = Window.partitionBy("metric").orderBy(F.col("key").desc(), F.col("product_id").asc())
    return (scored.filter(F.col("key").isNotNull()).withColumn("_pos", F.row_number().over(best))
            .filter(F.col("_pos") == 1).select("metric", "product_name", "value"))


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean view-to-cart and cart-to-purchase rates across products, summed exactly."""
    funnel = _funnel(Tables(spark, root))
    to_cart = exact_ratio_sum(funnel, [], "cart_adds", "views", "avg_view_to_cart_pct", 2, mean=True, percent=True)
    to_buy = exact_ratio_sum(funnel, [], "purchases", "cart_adds", "avg_cart_to_purchase_pct", 2, mean=True,
                             percent=True)
    return to_cart.crossJoin(F.broadcast(to_buy))  # both hold exactly one row


def session_funnel(spark: SparkSession, root: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Per-product funnel counted per browsing session instead of per given visit id.

    Sessions are each cookie's events split at gaps over ``gap_seconds``
    (``operators.temporal.sessionize``, which splits a heavy cookie by hour);
    a session bought if any of its events is a purchase.  Returns the
    product funnel's columns with sessions in place of visits.
    """
    from tillroll.operators.temporal import sessionize

    t = Tables(spark, root)
    events = t.clickstream.filter(F.col("event_time").isNotNull() & F.col("cookie_id").isNotNull())
    tagged = sessionize(events, "cookie_id", "event_time", gap_seconds) \
        .withColumn("session", F.concat_ws("|", F.col("cookie_id"), F.col("session_start").cast("string")))
    return product_funnel_frame(tagged.withColumn("visit_id", F.col("session")), t.page_hierarchy) \
        .withColumnsRenamed({"views": "view_sessions", "cart_adds": "cart_sessions",
                             "abandoned": "abandoned_sessions", "purchases": "purchase_sessions"})


# --- visit summary and campaigns -----------------------------------------------------------------

SUMMARY_COLUMNS = ["user_id", "visit_id", "visit_start_time", "page_views", "cart_adds", "purchase",
                   "campaign_name", "impression", "click", "cart_products"]


def visit_summary_frame(events: DataFrame, users: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit, user and campaign in force at the visit's start.

    Counters are taken per (visit, cookie) before the user join, then
    combined per (visit, user); the carted products keep their order by
    ``(sequence_number, page_id)`` through the merge.  Collecting products sorts the
    events of a task: dealt out by visit first, these are few enough to stay in memory.
    The cookie join holds only the users in memory; visits pass by unsorted, those of a very common cookie too.
    """
    products = pages.filter(F.col("product_id").isNotNull()).select("page_id", F.col("page_name").alias("_product"))
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = events.repartition(partitions, "visit_id", "cookie_id").join(products, "page_id", "left")
    cart_item = F.when(_is(CART) & F.col("_product").isNotNull(),
                       F.struct("sequence_number", "page_id", "_product"))
    per_cookie = tagged.groupBy("visit_id", "cookie_id").agg(
        F.min("event_time").alias("_start"),
        F.count_if(_is(VIEW)).alias("_views"), F.count_if(_is(CART)).alias("_carts"),
        F.count_if(_is(PURCHASE)).alias("_buys"), F.count_if(_is(IMPRESSION)).alias("_imps"),
        F.count_if(_is(CLICK)).alias("_clicks"), F.collect_list(cart_item).alias("_items"))
    user_map = users.select("cookie_id", "user_id").distinct().hint("shuffle_hash")
    per_visit = per_cookie.join(user_map, "cookie_id").groupBy("visit_id", "user_id").agg(
        F.min("_start").alias("visit_start_time"),
        F.sum("_views").cast("long").alias("page_views"), F.sum("_carts").cast("long").alias("cart_adds"),
        (F.sum("_buys") > 0).cast("int").alias("purchase"),
        F.sum("_imps").cast("long").alias("impression"), F.sum("_clicks").cast("long").alias("click"),
        F.flatten(F.collect_list("_items")).alias("_items"))
    items = F.transform(F.array_sort("_items"), lambda s: s["_product"])
    per_visit = per_visit.withColumn("cart_products", F.when(F.size("_items") > 0, F.array_join(items, ", "))).drop("_items")
    with_campaign = attach_intervals(per_visit, "visit_start_time", campaigns, "start_date", "end_date",
                                     ["campaign_name"])
    return with_campaign.select(*SUMMARY_COLUMNS)


def _summary(t: Tables) -> DataFrame:
    return visit_summary_frame(t.clickstream, t.web_users, t.page_hierarchy, t.campaigns)


def visit_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the per-visit summary table and return it."""
    frame = _summary(Tables(spark, root))
    return spark.read.parquet(write_table(frame, out or output_root(spark), "visit_summary"))


def campaign_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Visits, purchases and purchase rate per campaign and outside campaigns."""
    s = _summary(Tables(spark, root)).withColumn("period", F.coalesce("campaign_name", F.lit("No Campaign")))
    return (s.groupBy("period").agg(F.count(F.lit(1)).alias("total_visits"),
                                    F.sum("purchase").cast("long").alias("purchases"))
            .withColumn("purchase_rate_pct", _rate("purchases", "total_visits")))


def ad_exposure_groups(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rate and activity of visits by ad impression and click."""
    s = _summary(Tables(spark, root))
    group = (F.when((F.col("impression") > 0) & (F.col("click") > 0), "Impression + Click")
             .when(F.col("impression") > 0, "Impression, No Click").otherwise("No Impression"))
    per = s.groupBy(group.alias("user_group")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("purchase").cast("long").alias("purchases"),
        F.sum("cart_adds").alias("_carts"), F.sum("page_views").alias("_views"))
    return per.select("user_group", "visits", "purchases", _rate("purchases", "visits").alias("purchase_rate_pct"),
                      ratio("_carts", "visits", 2).alias("avg_cart_adds"),
                      ratio("_views", "visits", 2).alias("avg_page_views"))


def campaign_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: visits, impressions, clicks, click-through, purchases, purchase rate, cart adds."""
    s = _summary(Tables(spark, root)).filter(F.col("campaign_name").isNotNull())
    per = s.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("total_visits"), F.sum("impression").cast("long").alias("total_impressions"),
        F.sum("click").cast("long").alias("total_clicks"), F.sum("purchase").cast("long").alias("total_purchases"),
        F.sum("cart_adds").alias("_carts"))
    return per.select("campaign_name", "total_visits", "total_impressions", "total_clicks",
                      _rate("total_clicks", "total_impressions").alias("click_through_rate_pct"),
                      "total_purchases", _rate("total_purchases", "total_visits").alias("purchase_rate_pct"),
                      ratio("_carts", "total_visits", 2).alias("avg_cart_adds_per_visit"))


def cart_abandonment_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Cart adds and abandonment inside against outside campaign periods."""
    s = _summary(Tables(spark, root))
    period = F.when(F.col("campaign_name").isNotNull(), "Campaign Period").otherwise("No Campaign")
    carted = F.col("cart_adds") > 0
    per = s.groupBy(period.alias("period")).agg(
        F.sum("cart_adds").cast("long").alias("total_cart_adds"),
        F.count_if(carted & (F.col("purchase") == 0)).alias("visits_abandoned"),
        F.count_if(carted).alias("_carting"))
    return per.select("period", "total_cart_adds", "visits_abandoned",
                      _rate("visits_abandoned", "_carting").alias("abandonment_rate_pct"))


def top_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most cart adds, with their other totals."""
    s = _summary(Tables(spark, root))
    per = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_visits"), F.sum("page_views").cast("long").alias("total_page_views"),
        F.sum("cart_adds").cast("long").alias("total_cart_adds"), F.sum("purchase").cast("long").alias("total_purchases"),
        F.sum("impression").cast("long").alias("total_impressions"), F.sum("click").cast("long").alias("total_ad_clicks"))
    return top_n(per, n, [F.col("total_cart_adds").desc(), F.col("user_id").asc()])


def event_detail(spark: SparkSession, root: str) -> DataFrame:
    """Flat event-level view with user, event name, page, product and campaign in force.

    Only the users are held in memory for the cookie join; events pass by unsorted, those of a very common cookie too.
    """
    t = Tables(spark, root)
    users = t.web_users.select("cookie_id", "user_id").distinct().hint("shuffle_hash")
    pages = t.page_hierarchy.select("page_id", "page_name", "product_category", "product_id")
    events = t.clickstream.join(users, "cookie_id").join(pages, "page_id")
    events = events.select("visit_id", "user_id", "cookie_id", "sequence_number", "event_time",
                           event_name().alias("event_name"), "page_name", "product_category", "product_id")
    return attach_intervals(events, "event_time", t.campaigns, "start_date", "end_date", ["campaign_name"])


def campaign_product_lift_frame(events: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchase rates of the products that each campaign promoted, in visits inside and outside its period.

    Visits are counted by the campaigns that ran when they began, and buyers by product too.  Only these few counts meet the campaigns.
    """
    on_product = events.join(pages.select("page_id", "product_id"), "page_id", "left")
    carted = F.collect_set(F.when(F.col("event_type") == 2, F.col("product_id")))
    visits = on_product.groupBy("visit_id").agg(F.min("event_time").alias("began"), carted.alias("carted"), F.bool_or(F.col("event_type") == 3).alias("bought"))
    periods = campaigns.agg(F.array_sort(F.collect_list(F.struct("campaign_id", "start_date", "end_date"))).alias("_periods"))
    running = F.filter("_periods", lambda c: F.col("began").between(c["start_date"], c["end_date"]))
    visits = visits.crossJoin(F.broadcast(periods)).withColumn("running", F.transform(running, lambda c: c["campaign_id"]))
    counts = visits.groupBy("running").agg(F.count("*").alias("visits"))
    buyers = visits.filter("bought").select("running", F.explode("carted").alias("product_id")).groupBy("running", "product_id").agg(F.count("*").alias("buyers"))
    ends = F.transform(F.split("products", "-"), lambda x: F.trim(x).cast("int"))
    promoted = campaigns.select("campaign_id", F.explode(F.sequence(F.get(ends, F.lit(0)), F.element_at(ends, -1))).alias("product_id"))
    promoted = promoted.join(pages.select("product_id").distinct(), "product_id", "left_semi").select("campaign_id", "product_id")

    def split(counted: DataFrame, n: str, on) -> DataFrame:
        inside = F.array_contains("running", F.col("campaign_id"))
        return F.broadcast(promoted).join(counted, on).groupBy("campaign_id", promoted["product_id"]).agg(
            F.sum(F.when(inside, F.col(n)).otherwise(0)).alias(f"{n}_in"), F.sum(F.when(inside, 0).otherwise(F.col(n))).alias(f"{n}_out"))

    both = promoted.join(split(counts, "visits", F.lit(True)), ["campaign_id", "product_id"], "left").join(
        split(buyers, "buyers", "product_id"), ["campaign_id", "product_id"], "left").fillna(0)
    rates = both.withColumn("rate_in_pct", F.try_divide(F.col("buyers_in") * F.lit(100.0), F.col("visits_in"))).withColumn(
        "rate_out_pct", F.try_divide(F.col("buyers_out") * F.lit(100.0), F.col("visits_out")))
    return rates.select("campaign_id", "product_id", "visits_in", "buyers_in", "rate_in_pct", "visits_out", "buyers_out", "rate_out_pct",
                        F.try_divide("rate_in_pct", "rate_out_pct").alias("lift"))


def campaign_product_lift(spark: SparkSession, root: str) -> DataFrame:
    """Whether campaigns sold what they promoted."""
    t = Tables(spark, root)
    return campaign_product_lift_frame(t.clickstream, t.page_hierarchy, t.campaigns)


def ad_attribution_frame(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchases credited to the user's latest ad click before them, per campaign in whose period the click lies."""
    known = events.filter(F.col("event_type").isin(3, 5)).join(users.select("cookie_id", "user_id").distinct(), "cookie_id")
    bought = known.filter("event_type = 3").groupBy("user_id", "visit_id").agg(F.min("event_time").alias("event_time"))
    clicks = known.filter("event_type = 5").groupBy("user_id", "event_time").agg(F.collect_set("visit_id").alias("visits"))
    log = bought.select("user_id", "event_time", "visit_id", F.lit(None).cast("struct<at: timestamp_ntz, visits: array<string>>").alias("click")).unionByName(
        clicks.select("user_id", "event_time", F.lit(None).cast("string").alias("visit_id"), F.struct(F.col("event_time").alias("at"), "visits").alias("click")))
    upto = Window.partitionBy("user_id").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = log.withColumn("click", F.max("click").over(upto)).filter("visit_id is not null").select(
        F.col("click.at").alias("clicked"), F.array_contains("click.visits", F.col("visit_id")).alias("same"),
        F.timestamp_diff("MICROSECOND", F.col("click.at"), F.col("event_time")).alias("waited"))
    named = campaigns.select("campaign_id", "campaign_name", "start_date", "end_date")
    attached = attach_intervals(credited.filter("clicked is not null"), "clicked", named, "start_date", "end_date", ["campaign_id", "campaign_name"])
    found = attached.withColumn("campaign_name", F.when(F.col("campaign_id").isNull(), "No Campaign").otherwise(F.col("campaign_name"))).unionByName(
        credited.filter("clicked is null").withColumn("campaign_name", F.lit("No Click")), allowMissingColumns=True)
    totals = found.groupBy("campaign_id", "campaign_name").agg(F.count("*").alias("purchases"), F.count_if("same").alias("same_visit"),
                                                               (F.avg("waited") / 3_600_000_000).alias("mean_hours"))
    listed = named.select("campaign_id", "campaign_name").unionByName(
        campaigns.sparkSession.createDataFrame([(None, "No Campaign"), (None, "No Click")], "campaign_id int, campaign_name string"))
    return listed.unionByName(totals, allowMissingColumns=True).groupBy("campaign_id", "campaign_name").agg(
        F.coalesce(F.max("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.max("same_visit"), F.lit(0)).alias("same_visit"),
        F.max("mean_hours").alias("mean_hours"))


def ad_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Which campaigns' ad clicks led to purchases, in the same visit or later."""
    t = Tables(spark, root)
    return ad_attribution_frame(t.clickstream, t.web_users, t.campaigns)


# --- audit and refresh ---------------------------------------------------------------------------

AUDIT_RULES = ["not_null", "unknown_page", "unknown_event_type", "bad_sequence", quality.REPEATED, "unknown_cookie"]


def event_rules(events: DataFrame, pages: DataFrame, users: DataFrame) -> quality.TableRules:
    """The rules for events; those of unknown cookies are clean all the same."""
    rules = {
        "not_null": quality.any_null(EVENT_COLUMNS),
        "unknown_event_type": ~F.col("event_type").between(1, 5),
        "bad_sequence": F.col("sequence_number") <= 0,
    }
    references = {"unknown_page": ("page_id", pages, "page_id"), "unknown_cookie": ("cookie_id", users, "cookie_id")}
    return quality.TableRules("clickstream", events.select(*EVENT_COLUMNS), rules, AUDIT_RULES, references, (quality.REPEATED, "unknown_cookie"),
                              large=("unknown_cookie", "visit_id"))


def _audit(spark: SparkSession, t: Tables, out: str, version: str) -> DataFrame:
    rules = event_rules(t.clickstream, t.page_hierarchy, t.web_users)
    return quality.write_audited(rules.flagged(), EVENT_COLUMNS, out, "clickstream", version, rules.tolerated, clean_name="clean_events")


def load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit the clickstream; write clean events and the quarantine; return the counts."""
    flagged = _audit(spark, Tables(spark, root), out or output_root(spark), "audit-" + input_version(spark, root))
    return quality.violation_counts(flagged, AUDIT_RULES)


def refresh_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the clickstream and rebuild clean events, both funnels and the visit summary.

    Every table is written as a version keyed by the input folder, each
    committing atomically; a restart skips the tables that already committed.
    """
    t = Tables(spark, root)
    out = out or output_root(spark)
    version = "refresh-" + input_version(spark, root)
    _audit(spark, t, out, version)
    funnel = spark.read.parquet(write_table(_funnel(t), out, "product_funnel", version))
    write_table(category_funnel_frame(funnel), out, "category_funnel", version)
    write_table(_summary(t), out, "visit_summary", version)
    counts = [spark.read.parquet(f"{out}/{name}/v={version}").agg(F.lit(name).alias("table_name"),
                                                                   F.count(F.lit(1)).alias("rows_written"))
              for name in ("clean_events", "product_funnel", "category_funnel", "visit_summary")]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- reference SQL ----------------------------------------------------------------------------
# DuckDB statements stating what each query returns; tests compare every query with its statement.

_EVENT_NAME_SQL = ("CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase' "
                   "WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END")

EVENT_COUNTS_SQL = f"""SELECT event_type, {_EVENT_NAME_SQL} AS event_name, count(*) AS event_count
FROM clickstream WHERE event_type IS NOT NULL GROUP BY event_type"""

MONTHLY_VISITS_SQL = """SELECT CAST(date_trunc('month', s) AS DATE) AS month_start, count(*) AS unique_visits
FROM (SELECT visit_id, min(event_time) AS s FROM clickstream GROUP BY visit_id) WHERE s IS NOT NULL GROUP BY 1"""

VISIT_OUTCOMES_SQL = f"""WITH v AS (SELECT visit_id, coalesce(bool_or(event_type = 3), false) AS bought,
                         coalesce(bool_or(event_type = 1 AND page_id = 12), false) AS checkout
                  FROM clickstream GROUP BY visit_id)
SELECT {sql_ratio('count_if(bought)', 'count(*)', percent=True)} AS pct_visits_with_purchase,
       {sql_ratio('count_if(checkout AND NOT bought)', 'count(*)', percent=True)} AS pct_checkout_no_purchase FROM v"""

TOP_PAGES_SQL = """SELECT p.page_name, count(*) AS view_count FROM clickstream e JOIN page_hierarchy p USING (page_id)
WHERE e.event_type = 1 GROUP BY p.page_id, p.page_name ORDER BY view_count DESC, p.page_id LIMIT 3"""

CATEGORY_ENGAGEMENT_SQL = """SELECT p.product_category, count_if(e.event_type = 1) AS page_views,
       count_if(e.event_type = 2) AS cart_adds
FROM clickstream e JOIN page_hierarchy p USING (page_id) WHERE p.product_category IS NOT NULL GROUP BY 1"""

TOP_PURCHASED_PRODUCTS_SQL = """SELECT p.page_name AS product_name, count(*) AS purchase_count
FROM clickstream e JOIN page_hierarchy p USING (page_id)
WHERE e.event_type = 2 AND p.product_id IS NOT NULL
  AND e.visit_id IN (SELECT visit_id FROM clickstream WHERE event_type = 3)
GROUP BY p.product_id, p.page_name ORDER BY purchase_count DESC, p.product_id LIMIT 3"""

TOP_PATHS_SQL = """WITH v AS (
  SELECT e.visit_id,
         string_agg(CASE WHEN e.event_type = 1 THEN p.page_name END, ' > '
                    ORDER BY e.sequence_number, e.event_time) AS path,
         coalesce(bool_or(e.event_type = 3), false) AS bought
  FROM clickstream e LEFT JOIN page_hierarchy p USING (page_id) GROUP BY e.visit_id)
SELECT path, count(*) AS visits, count_if(bought) AS buyers FROM v WHERE path IS NOT NULL
GROUP BY path ORDER BY visits DESC, path LIMIT 20"""

USER_COOKIE_STATS_SQL = f"""WITH a AS (SELECT u.user_id, count(DISTINCT u.cookie_id) AS n FROM web_users u
                  WHERE u.cookie_id IN (SELECT cookie_id FROM clickstream) GROUP BY 1)
SELECT (SELECT count(DISTINCT user_id) FROM web_users) AS total_users,
       {sql_ratio('sum(n)', 'count(*)')} AS avg_cookies_per_user FROM a"""

PRODUCT_FUNNEL_SQL = """WITH e AS (SELECT e.visit_id, e.event_type, p.product_id FROM clickstream e
                  LEFT JOIN page_hierarchy p USING (page_id)),
bought AS (SELECT visit_id, coalesce(bool_or(event_type = 3), false) AS b FROM e GROUP BY 1),
vp AS (SELECT visit_id, product_id, bool_or(event_type = 1) AS viewed, bool_or(event_type = 2) AS added
       FROM e WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT vp.product_id, p.page_name AS product_name, p.product_category, count_if(viewed) AS views,
       count_if(added) AS cart_adds, count_if(added AND NOT b) AS abandoned, count_if(added AND b) AS purchases
FROM vp JOIN bought USING (visit_id) JOIN page_hierarchy p ON p.product_id = vp.product_id
GROUP BY vp.product_id, p.page_name, p.product_category"""

CATEGORY_FUNNEL_SQL = f"""WITH f AS ({PRODUCT_FUNNEL_SQL})
SELECT product_category, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, CAST(sum(purchases) AS BIGINT) AS purchases FROM f GROUP BY 1"""

_SUMMARY_SQL = """events AS (SELECT e.*, u.user_id, p.product_id, p.page_name FROM clickstream e
                JOIN (SELECT DISTINCT cookie_id, user_id FROM web_users) u USING (cookie_id)
                LEFT JOIN page_hierarchy p USING (page_id)),
v AS (SELECT user_id, visit_id, min(event_time) AS visit_start_time, count_if(event_type = 1) AS page_views,
             count_if(event_type = 2) AS cart_adds, CAST(bool_or(event_type = 3) AS INTEGER) AS purchase,
             count_if(event_type = 4) AS impression, count_if(event_type = 5) AS click,
             string_agg(CASE WHEN event_type = 2 AND product_id IS NOT NULL THEN page_name END, ', '
                        ORDER BY sequence_number, page_id) AS cart_products
      FROM events GROUP BY user_id, visit_id),
summary AS (SELECT v.user_id, v.visit_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase, c.campaign_name,
                   v.impression, v.click, v.cart_products
            FROM v LEFT JOIN campaigns c ON v.visit_start_time BETWEEN c.start_date AND c.end_date)"""

VISIT_SUMMARY_SQL = f"WITH {_SUMMARY_SQL} SELECT * FROM summary"

CAMPAIGN_PURCHASE_RATE_SQL = f"""WITH {_SUMMARY_SQL}
SELECT coalesce(campaign_name, 'No Campaign') AS period, count(*) AS total_visits, CAST(sum(purchase) AS BIGINT) AS purchases,
       {sql_ratio('sum(purchase)', 'count(*)', percent=True)} AS purchase_rate_pct FROM summary GROUP BY 1"""

AD_EXPOSURE_GROUPS_SQL = f"""WITH {_SUMMARY_SQL}
SELECT CASE WHEN impression > 0 AND click > 0 THEN 'Impression + Click' WHEN impression > 0 THEN 'Impression, No Click'
            ELSE 'No Impression' END AS user_group,
       count(*) AS visits, CAST(sum(purchase) AS BIGINT) AS purchases,
       {sql_ratio('sum(purchase)', 'count(*)', percent=True)} AS purchase_rate_pct,
       {sql_ratio('sum(cart_adds)', 'count(*)')} AS avg_cart_adds, {sql_ratio('sum(page_views)', 'count(*)')} AS avg_page_views
FROM summary GROUP BY 1"""

CAMPAIGN_SCORECARD_SQL = f"""WITH {_SUMMARY_SQL}
SELECT campaign_name, count(*) AS total_visits, CAST(sum(impression) AS BIGINT) AS total_impressions,
       CAST(sum(click) AS BIGINT) AS total_clicks, {sql_ratio('sum(click)', 'sum(impression)', percent=True)} AS click_through_rate_pct,
       CAST(sum(purchase) AS BIGINT) AS total_purchases, {sql_ratio('sum(purchase)', 'count(*)', percent=True)} AS purchase_rate_pct,
       {sql_ratio('sum(cart_adds)', 'count(*)')} AS avg_cart_adds_per_visit
FROM summary WHERE campaign_name IS NOT NULL GROUP BY 1"""

CART_ABANDONMENT_BY_PERIOD_SQL = f"""WITH {_SUMMARY_SQL}
SELECT CASE WHEN campaign_name IS NOT NULL THEN 'Campaign Period' ELSE 'No Campaign' END AS period,
       CAST(sum(cart_adds) AS BIGINT) AS total_cart_adds, count_if(cart_adds > 0 AND purchase = 0) AS visits_abandoned,
       {sql_ratio('count_if(cart_adds > 0 AND purchase = 0)', 'count_if(cart_adds > 0)', percent=True)} AS abandonment_rate_pct
FROM summary GROUP BY 1"""

TOP_USERS_SQL = f"""WITH {_SUMMARY_SQL}
SELECT user_id, count(*) AS total_visits, CAST(sum(page_views) AS BIGINT) AS total_page_views,
       CAST(sum(cart_adds) AS BIGINT) AS total_cart_adds, CAST(sum(purchase) AS BIGINT) AS total_purchases,
       CAST(sum(impression) AS BIGINT) AS total_impressions, CAST(sum(click) AS BIGINT) AS total_ad_clicks
FROM summary GROUP BY 1 ORDER BY total_cart_adds DESC, user_id LIMIT 10"""

EVENT_DETAIL_SQL = f"""SELECT e.visit_id, u.user_id, e.cookie_id, e.sequence_number, e.event_time, {_EVENT_NAME_SQL} AS event_name,
       p.page_name, p.product_category, p.product_id, c.campaign_name
FROM clickstream e JOIN (SELECT DISTINCT cookie_id, user_id FROM web_users) u USING (cookie_id)
JOIN page_hierarchy p USING (page_id)
LEFT JOIN campaigns c ON e.event_time BETWEEN c.start_date AND c.end_date"""

LOAD_AUDIT_SQL = """WITH e AS (SELECT * FROM clickstream)
SELECT 'not_null' AS rule, count_if(visit_id IS NULL OR cookie_id IS NULL OR page_id IS NULL OR event_type IS NULL
                                    OR sequence_number IS NULL OR event_time IS NULL) AS violations FROM e
UNION ALL SELECT 'unknown_page', count_if(page_id IS NOT NULL AND page_id NOT IN (SELECT page_id FROM page_hierarchy
                                                                                   WHERE page_id IS NOT NULL)) FROM e
UNION ALL SELECT 'unknown_event_type', count_if(event_type NOT BETWEEN 1 AND 5) FROM e
UNION ALL SELECT 'bad_sequence', count_if(sequence_number <= 0) FROM e
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e))
UNION ALL SELECT 'unknown_cookie', count_if(cookie_id IS NOT NULL AND cookie_id NOT IN (SELECT cookie_id FROM web_users
                                                                                         WHERE cookie_id IS NOT NULL)) FROM e"""

FUNNEL_LEADERS_SQL = f"""WITH f AS ({PRODUCT_FUNNEL_SQL}),
m AS (SELECT 'Most Views' AS metric, product_id, product_name, CAST(views AS DOUBLE) AS k, CAST(views AS DOUBLE) AS value FROM f
      UNION ALL SELECT 'Most Cart Adds', product_id, product_name, cart_adds, cart_adds FROM f
      UNION ALL SELECT 'Most Purchases', product_id, product_name, purchases, purchases FROM f
      UNION ALL SELECT 'Highest Abandonment Rate', product_id, product_name, abandoned / cart_adds,
                       {sql_ratio('abandoned', 'cart_adds', percent=True)} FROM f WHERE cart_adds <> 0
      UNION ALL SELECT 'Highest View To Purchase Rate', product_id, product_name, purchases / views,
                       {sql_ratio('purchases', 'views', percent=True)} FROM f WHERE views <> 0)
SELECT metric, product_name, value FROM m
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY k DESC, product_id) = 1"""

SESSION_FUNNEL_SQL = """WITH e0 AS (SELECT * FROM clickstream WHERE event_time IS NOT NULL AND cookie_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN event_time END AS st
      FROM e0 WINDOW w AS (PARTITION BY cookie_id ORDER BY event_time)),
ses AS (SELECT *, max(st) OVER (PARTITION BY cookie_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_start FROM g),
e AS (SELECT s.cookie_id || '|' || CAST(s.session_start AS VARCHAR) AS sid, s.event_type, p.product_id
      FROM ses s LEFT JOIN page_hierarchy p USING (page_id)),
bought AS (SELECT sid, coalesce(bool_or(event_type = 3), false) AS b FROM e GROUP BY 1),
sp AS (SELECT sid, product_id, bool_or(event_type = 1) AS viewed, bool_or(event_type = 2) AS added
       FROM e WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT sp.product_id, p.page_name AS product_name, p.product_category, count_if(viewed) AS view_sessions,
       count_if(added) AS cart_sessions, count_if(added AND NOT b) AS abandoned_sessions,
       count_if(added AND b) AS purchase_sessions
FROM sp JOIN bought USING (sid) JOIN page_hierarchy p ON p.product_id = sp.product_id
GROUP BY sp.product_id, p.page_name, p.product_category"""

CAMPAIGN_PRODUCT_LIFT_SQL = """WITH v AS (SELECT visit_id, min(event_time) AS began, bool_or(event_type = 3) AS bought FROM clickstream GROUP BY 1),
c AS (SELECT DISTINCT visit_id, product_id FROM clickstream JOIN page_hierarchy USING (page_id) WHERE event_type = 2 AND product_id IS NOT NULL),
p AS (SELECT DISTINCT campaign_id, start_date, end_date, product_id FROM campaigns JOIN page_hierarchy
      ON product_id BETWEEN CAST(split_part(products, '-', 1) AS INTEGER) AND CAST(split_part(products, '-', -1) AS INTEGER)),
x AS (SELECT p.campaign_id, p.product_id, v.began BETWEEN p.start_date AND p.end_date AS inside, v.bought AND c.visit_id IS NOT NULL AS buys
      FROM p CROSS JOIN v LEFT JOIN c ON c.visit_id = v.visit_id AND c.product_id = p.product_id),
n AS (SELECT campaign_id, product_id, count_if(inside) AS visits_in, count_if(inside AND buys) AS buyers_in, count_if(NOT inside) AS visits_out,
             count_if(NOT inside AND buys) AS buyers_out FROM x GROUP BY 1, 2)
SELECT campaign_id, product_id, visits_in, buyers_in, 100.0::DOUBLE * buyers_in / nullif(visits_in, 0) AS rate_in_pct, visits_out, buyers_out,
       100.0::DOUBLE * buyers_out / nullif(visits_out, 0) AS rate_out_pct,
       (100.0::DOUBLE * buyers_in / nullif(visits_in, 0)) / nullif(100.0::DOUBLE * buyers_out / nullif(visits_out, 0), 0) AS lift FROM n"""

AD_ATTRIBUTION_SQL = """WITH e AS (SELECT DISTINCT visit_id, user_id, event_type, event_time FROM clickstream JOIN web_users USING (cookie_id) WHERE event_type IN (3, 5)),
b AS (SELECT visit_id, user_id, min(event_time) AS at FROM e WHERE event_type = 3 GROUP BY 1, 2),
k AS (SELECT b.*, (SELECT max(event_time) FROM e WHERE event_type = 5 AND e.user_id = b.user_id AND event_time <= b.at) AS clicked FROM b),
s AS (SELECT k.*, EXISTS (SELECT 1 FROM e WHERE event_type = 5 AND e.user_id = k.user_id AND e.visit_id = k.visit_id AND event_time = clicked) AS same FROM k),
f AS (SELECT s.*, c.campaign_id, CASE WHEN clicked IS NULL THEN 'No Click' ELSE coalesce(c.campaign_name, 'No Campaign') END AS campaign_name
      FROM s LEFT JOIN campaigns c ON clicked BETWEEN c.start_date AND c.end_date),
l AS (SELECT campaign_id, campaign_name FROM campaigns UNION ALL SELECT NULL, 'No Campaign' UNION ALL SELECT NULL, 'No Click')
SELECT l.campaign_id, l.campaign_name, count(f.visit_id) AS purchases, coalesce(count_if(f.same), 0) AS same_visit,
       avg(epoch_us(f.at) - epoch_us(f.clicked)) / 3600000000 AS mean_hours
FROM l LEFT JOIN f ON f.campaign_name = l.campaign_name AND f.campaign_id IS NOT DISTINCT FROM l.campaign_id GROUP BY 1, 2"""
