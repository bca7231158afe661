"""entlens: company-profile building on Spark DataFrames.

The package turns messy, multi-collection registry exports into clean records,
one merged profile per company, search documents, coverage reports, incremental
snapshots and similar-company lists.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark's own functions, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.

Layout:

* ``sources``   -- reading tables and tagged export lines, writing sinks.
* ``functions`` -- column expressions shared by the operators (blank tests,
  date and epoch cleaning, number coercion, character vectors).
* ``operators`` -- the data operators: cleaning, consolidation,
  classification, features, reports, search documents, similarity and
  incremental merges.
* ``plans``     -- the batch jobs and named queries that compose operators.
* ``streaming`` -- Structured Streaming forms of the clean layer and the
  daily profile upserts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
