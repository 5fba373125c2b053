"""ksiega: general-ledger analytics on Spark DataFrames.

Reads Polish ERP ledger exports, cleans dates, amounts and tax IDs, stages
journal lines against a chart of accounts and builds profit-and-loss,
accounts-payable and VAT reports guarded by data-quality checks.

Layout:

* ``functions``  column expressions (parsers, account rules, tax IDs)
* ``sources``    readers, CSV export scanning, stored tables, sinks
* ``operators``  reusable DataFrame-to-DataFrame building blocks
* ``plans``      the published jobs: loading, staging, marts, checks, reports
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
