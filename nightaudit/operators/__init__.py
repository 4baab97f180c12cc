"""DataFrame transformations.

Data may be heavily skewed toward any hotel, reservation, version, file or set of duplicates. Groups
are therefore pre-aggregated before a shuffle, and window partitions are bounded by the number of
dates. :mod:`nightaudit.operators.groups` provides helpers for cases where neither is possible.
"""
