"""tallyframe: batch and streaming text, reading, matrix, table and file jobs on Spark.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and Spark distributes it.  The
subpackages are:

* ``functions`` -- column expressions: line and token splitting, strict
  number parsing, 32-bit float rounding.
* ``operators`` -- reusable DataFrame transforms: word counts, temperature
  bands, sparse matrix products, record projections, load checks.
* ``sources`` -- reading and writing: table scans, key/value text sinks,
  delimited records, JDBC transfer, byte-exact file copies, catalog tables.
* ``plans`` -- end-to-end jobs over a folder of input tables, one function
  per job taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep
  results current while input arrives.
"""

__version__ = "0.1.0"
