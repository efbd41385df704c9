"""tillroll: business analytics on Spark DataFrames.

Reusable operators (``tillroll.operators``) and ready-made queries for seven
small-business domains (``tillroll.plans``): retail baskets, restaurant
loyalty, pizza delivery, web clickstream, a neobank ledger, weekly grocery
sales and subscriptions.  Everything is expressed with Spark's built-in
DataFrame functions so Catalyst can push filters into the Parquet scan, prune
columns and plan partial aggregation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
