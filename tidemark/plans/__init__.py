"""Jobs: each reads landed feed tables from a landing folder, runs its loads or
queries as one Spark plan per step, and returns the resulting DataFrame.

Every job takes ``(spark, landing)`` first. Jobs that maintain tables take a
``warehouse``; without one they build what they need in a fresh warehouse below the
cluster's shared folder.
"""
