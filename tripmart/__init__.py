"""tripmart: a Spark-native monthly trip warehouse.

Raw monthly trip files are conformed into a typed *bronze* table, and bronze is
turned into a *gold* star schema (one fact table and five dimensions).  Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
