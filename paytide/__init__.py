"""paytide: card-payment batch analytics on Apache Spark.

Daily CSV batch files land in an object store; paytide gates them, loads each
one exactly once into an append-only raw table, and rebuilds staged, enriched
and fact tables (monthly user spend, quarterly merchant performance) from it.
Every job is a DataFrame plan, so Catalyst prunes columns, pushes filters and
plans shuffles; nothing is collected to the driver.
"""

__all__ = ["config"]
