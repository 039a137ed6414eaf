"""Source-agnostic DataFrame transformations.

Most are lazy and only build a query plan. Those that rank large groups, iterate or collect table
statistics before a join run Spark jobs eagerly and materialize their results in scratch storage.
"""
