"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A data directory is a store or an extract; see :class:`nightaudit.sources.store.Store`. Queries
never modify it. Those that load or write data use a scratch store layered on top of the directory,
so they also serve as dry runs of the jobs.
"""
