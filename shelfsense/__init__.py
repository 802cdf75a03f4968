"""shelfsense: weekly retail sales harmonization and analytics on Apache Spark.

Reads weekly sales feeds from several providers, maps them onto one schema, cleans
and types their values, assigns ISO fiscal weeks, fills product and retailer
attributes from master tables, removes duplicates, sets invalid rows aside with a
reason, and computes unit price, promotion splits, weekly totals and market share.
Every step is a lazy DataFrame transformation built from native Spark expressions.
"""

__version__ = "0.1.0"
