"""Declared schemas of the raw tables.

Tables are always read with these schemas rather than inferred ones, so a
file with a drifted type fails loudly at the scan instead of silently
changing query results.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_H = T.ShortType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_DBL = T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    # retail
    "basket_lines": _struct(("prod_id", _S), ("qty", _I), ("price", _I), ("discount", _I),
                            ("member", T.BooleanType()), ("txn_id", _S), ("start_txn_time", _TS)),
    "product_details": _struct(("product_id", _S), ("price", _I), ("product_name", _S),
                               ("category_id", _I), ("segment_id", _I), ("style_id", _I),
                               ("category_name", _S), ("segment_name", _S), ("style_name", _S)),
    "product_hierarchy": _struct(("id", _L), ("parent_id", _L), ("level_text", _S), ("level_name", _S)),
    # web
    "clickstream": _struct(("visit_id", _S), ("cookie_id", _S), ("page_id", _I), ("event_type", _I),
                           ("sequence_number", _I), ("event_time", _TS)),
    "web_users": _struct(("user_id", _L), ("cookie_id", _S), ("start_date", _TS)),
    "page_hierarchy": _struct(("page_id", _I), ("page_name", _S), ("product_category", _S),
                              ("product_id", _I)),
    "campaigns": _struct(("campaign_id", _I), ("products", _S), ("campaign_name", _S),
                         ("start_date", _TS), ("end_date", _TS)),
    # ledger
    "bank_txns": _struct(("customer_id", _L), ("txn_date", _D), ("txn_type", _S), ("txn_amount", _I)),
    "customer_nodes": _struct(("customer_id", _L), ("region_id", _H), ("node_id", _H),
                              ("start_date", _D), ("end_date", _D)),
    # weekly
    "weekly_sales": _struct(("week_date", _S), ("region", _S), ("platform", _S), ("segment", _S),
                            ("customer_type", _S), ("transactions", _I), ("sales", T.DecimalType(14, 2))),
    # subscriptions
    "plan_changes": _struct(("customer_id", _L), ("plan_id", _H), ("start_date", _D)),
    # delivery: raw text as captured, every column nullable
    "pizza_orders": _struct(("order_id", _L), ("customer_id", _L), ("pizza_id", _L), ("exclusions", _S),
                            ("extras", _S), ("order_time", _TS)),
    "runner_orders": _struct(("order_id", _L), ("runner_id", _L), ("pickup_time", _S), ("distance", _S),
                             ("duration", _S), ("cancellation", _S)),
    "runner_ratings": _struct(("rating_id", _L), ("order_id", _L), ("rating", T.ShortType()), ("rated_at", T.TimestampNTZType())),
    "runners": _struct(("runner_id", _L), ("registration_date", _D)),
    # loyalty
    "point_rules": _struct(("rule_id", _L), ("category", _S), ("first_days", _I), ("multiplier", _I), ("start_date", _D), ("end_date", _D)),
    # order tables used by the restaurant loyalty queries
    "orders": _struct(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _DBL),
                      ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _struct(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
                        ("l_quantity", _DBL), ("l_extendedprice", _DBL), ("l_discount", _DBL),
                        ("l_tax", _DBL), ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "part": _struct(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
                    ("p_retailprice", _DBL)),
    "customer": _struct(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _DBL),
                        ("c_mktsegment", _S)),
    "nation": _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
}


def schema_of(name: str) -> T.StructType:
    return SCHEMAS[name]
