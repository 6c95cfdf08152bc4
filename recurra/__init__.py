"""Subscription-revenue analytics on Spark.

The package turns a staged general-ledger extract, CRM extracts, acquired-company
rows, marketplace and card-payment feeds and plans into billings, annual contract
value, monthly recurring-revenue waterfalls, retention series with cohorts and an
incrementally maintained metrics fact.  Every job is a DataFrame transformation
built from Spark's own functions, so Catalyst prunes columns, pushes filters into
the Parquet scans and picks the join strategies.

Layout:

* ``sources``   -- declared table schemas, snapshot selection, staging casts,
  calendars and table writers.
* ``functions`` -- Column helpers shared by every job (guarded division,
  lenient dates, quarter arithmetic, canonical text for hashing).
* ``operators`` -- reusable transformations: contract measures, classifiers,
  enrichment joins, aggregations, period series, reconciliation and merges.
* ``plans``     -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the feeds and the merge.
"""

__all__ = ["config"]
