"""Spark jobs, organised by subject area.

In each package, the topic modules operate on DataFrames, a ``LandingFolder`` or a ``Warehouse`` provided
by the caller. ``queries`` runs them on a directory of input tables through ``query(spark, data_dir)``
entry points, and anything they persist goes to the scratch directory. The ``.sql`` files are equivalent
DuckDB queries; the tests compare the results of the two.
"""
