"""Per-trail boosted-tree classifiers, each stored as one table row.

Spark groups the rows by trail and distributes the groups across the cluster. A trail has at most one
row per day, so group size is bounded by the date range. Computation within each group runs in NumPy.
"""
