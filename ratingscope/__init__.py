"""Business-listing and review analytics as Spark DataFrame jobs.

The package answers questions about businesses and the star ratings users give
them: which businesses are at a location, which are best rated, what their
addresses and categories are, and who reviewed them.  It also loads the raw
caret-delimited files in which listings and reviews arrive, validates them,
merges corrections, and keeps rolling results up to date as files land.

Layout:

* ``functions``  column expressions (line splitting, number formatting,
  address parsing) that stay inside Spark's generated code;
* ``sources``    readers and writers for delimited text, key-value text,
  staged tables and the parquet tables of a warehouse folder;
* ``operators``  generic DataFrame operators (filters, joins, grouped
  aggregates, top-k, ranking, unions) that know nothing about reviews;
* ``plans``      the report queries, composed from the operators;
* ``streaming``  Structured Streaming jobs over landing folders;
* ``warehouse``  every query as a function of ``(spark, tables_dir)``;
* ``jobs``       command-line entry points that run a report as its own job.
"""

__version__ = "0.1.0"
