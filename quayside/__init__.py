"""quayside: telemetry, sales and product-dimension jobs on stock Apache Spark.

The package lands broker messages as raw (bronze) tables, refines them into typed
(silver) tables, keeps a product dimension current with three-way merges and soft
deletes, joins and aggregates the streams into reporting (gold) tables, keeps the
tables in shape, and trains, explains and serves a battery-voltage regression.

Every job is a DataFrame-to-DataFrame function that works on batch and streaming
inputs alike; readers, writers and per-run folders sit around them.
"""

__all__ = ["session"]
