"""ledgerlens: e-commerce data cleaning and reporting on Apache Spark.

The library turns raw customer, product and transaction tables into a clean
layer and a set of financial and customer reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop session or on a large cluster.

Subpackages:

* ``functions`` -- column expressions shared by all operators (missing-value
  tokens, date parsing, country names, guarded ratios, exact money sums).
* ``sources``   -- readers and writers for raw tables, the versioned table
  layers the jobs write, and delivered CSV feed files.
* ``operators`` -- cleaning, joins, aggregations, order statistics, data
  quality checks, approximate aggregates and learned models.
* ``plans``     -- whole jobs and ready-made queries over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
