"""Governed dataset releases on Spark.

A release request names a source schema, tables and columns. The engine
validates the request against the source catalog, extracts exactly those
columns, gives them portable types, stages them as files or database tables,
and publishes the release with a SHA-512 manifest or a set of access grants.
Every step is a DataFrame job, so the same code runs on a laptop and on a
large cluster.
"""

__version__ = "0.1.0"
