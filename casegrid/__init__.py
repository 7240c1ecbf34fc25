"""casegrid: a Spark-native warehouse for public-complaint case tracking.

The library turns the operational tables of a complaints service (complaints,
their processing steps, users, admins, news and categories, plus a change feed
of complaints and a table of reply requests) into a star schema of two
snapshot facts and five day-partitioned dimensions, and drafts replies to
complaints in bulk with a caller-supplied text model.

Subpackages:

* ``functions`` - column expressions (id prefixing, phone parsing, labels,
  text formatting, day arithmetic).
* ``sources``   - table schemas, readers and writers (Parquet, JDBC, staged
  CSV, fact and day-partitioned dimension tables).
* ``operators`` - DataFrame-to-DataFrame building blocks (measures, feed
  handling, data-quality checks, approximate summaries, replies).
* ``plans``     - the warehouse pipelines composed from the operators, and the
  job functions that run them over a folder of source tables.
* ``streaming`` - Structured Streaming jobs over the change feed, the step log
  and the reply requests.
"""

from casegrid.session import build_session

__all__ = ["build_session"]
