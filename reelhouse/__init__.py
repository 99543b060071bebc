"""Spark jobs that turn scraped film and TV listings into a clean warehouse.

Subpackages:

* ``functions`` - column expressions that parse and clean raw text;
* ``operators`` - DataFrame-to-DataFrame table steps (names, NULLs, dedup,
  dense keys, graph and sketch helpers);
* ``sources`` - CSV and Parquet readers and warehouse table sinks;
* ``plans`` - composed jobs: the cleaning recipe, the warehouse build, full
  and incremental loads, quality checks and reports;
* ``streaming`` - Structured Streaming versions of the cleaning and counting
  jobs.
"""
