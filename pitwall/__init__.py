"""Motorsport season analytics on Spark.

Landed API responses and race-session files become validated raw tables,
staging views, intermediate models and marts of results and standings, kept
current with incremental loads and a Type 2 history, checked for quality and
queried for every series and season at once. See ``pitwall.jobs`` for the
named jobs and README.md for how to run them.
"""

__version__ = "0.1.0"
