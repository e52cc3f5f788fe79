"""Spark jobs for the financial statements that listed companies file with the regulator.

The package turns raw, account-level filing lines into wide quarterly statements, enriches them
from the company registry, derives features for a gross-profit model, profiles data quality and
computes the per-company statistics behind the usual reports. Every public function is a plain
``DataFrame -> DataFrame`` transform, so callers compose one lazy Catalyst plan and only sinks,
model fits and streaming triggers start Spark jobs.

Subpackages:

* ``functions``  column expressions (dates, scaling, labels, growth rates, slugs)
* ``operators``  reusable relational building blocks (pivot, lags, statistics)
* ``sources``    readers and writers: CSV filings, registry, archives, the Parquet lake
* ``plans``      the statement, registry, feature, report, quality and model jobs
* ``streaming``  Structured Streaming versions of the statement and audit jobs
* ``jobs``       one ``(spark, root)`` entry per job over a folder of filing tables
"""

__version__ = "0.1.0"
