"""Customer-enrichment analytics on Spark.

Turns shop rosters and the nested JSON answers of people-data vendors into typed
profile tables, keeps those tables current (incremental enrichment and store
tagging), profiles audiences overall and per store, and reconciles two vendors.

Every operator takes and returns DataFrames and is built from Spark's built-in
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
