"""Shortage monitoring on Spark.

Follows product-shortage listings over time: extracts rows from fetched listing pages and
CSV archives, cleans and de-duplicates them into daily snapshots, loads them into a
date-partitioned history, raises alerts when a shortage appears or is resolved, and answers
questions about durations, status changes, daily trends and the most affected products.

Every operator is a function from DataFrames to a lazy DataFrame; only ``plans.store``,
``plans.jobs`` and ``streaming`` write anything.
"""

__all__ = ["labels", "schemas"]
