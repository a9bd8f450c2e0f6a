"""Supply-chain analytics on Spark.

Validates raw procurement tables (suppliers, contracts, purchase orders,
shipments, inventory), models them as a star schema, computes delivery,
fill-rate, contract-utilization and spend-leakage KPIs with their roll-ups
and smoothed trends, builds supplier-day features and trains a
late-shipment risk model.  Every step is a DataFrame plan that Spark
partitions and shuffles; nothing is collected except small results.
"""

__all__ = ["session"]
