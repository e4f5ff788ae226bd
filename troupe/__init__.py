"""troupe: analytics over film catalogs, performer rosters, book corpora and message feeds.

Every job is a Spark DataFrame plan: tables are read with fixed schemas, the work is
expressed with built-in column functions, joins, aggregations and windows, and Catalyst
with adaptive execution chooses the physical strategy.
"""

__version__ = "0.1.0"
