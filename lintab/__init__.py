"""lintab: distributed linear algebra over ordinary Spark tables.

Vectors and matrices are DataFrames keyed by 64-bit indices; operators are
plain functions from DataFrames to DataFrames built from Spark SQL
projections, joins and aggregations, and a conjugate-gradient solver runs
many systems at once as Spark jobs.
"""

__version__ = "0.1.0"
