"""tallyloom: batch and streaming text, graph, staff and clustering analytics on Spark.

Every job is a plain function from DataFrames (or a folder of Parquet tables) to a
DataFrame, written with built-in Spark SQL expressions so that Catalyst plans it and
the work is spread over the cluster.

Package layout:

* ``sources``   -- readers and writers: Parquet tables, text lines, count files,
  edge lists, point files and typed staff tables.
* ``functions`` -- column expressions shared by several jobs (tokenizing, count-line
  parsing, point validation and distances).
* ``operators`` -- DataFrame-to-DataFrame operators, one module per family.
* ``plans``     -- end-to-end jobs that read the input tables of a data folder and
  return a result DataFrame; each is what one would schedule in production.
* ``streaming`` -- Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
