"""ledgerflow: consolidation and expense analytics for quarterly accounting ledgers on Spark.

The package reads raw registry and ledger data (delimited text lines, ZIP archives,
fetched directory listings), cleans and enriches it into typed tables, and answers
expense questions over those tables. Every step is a function from DataFrames (or
Columns) to DataFrames (or Columns), so the whole job is one lazy Spark plan that
Catalyst can prune, push down and re-plan at run time.

Sub-packages:

- ``functions``: column-level rules (amount parsing, key stripping, tax-ID check,
  quarter dates, exact rounding, currency formatting).
- ``sources``: readers and writers (warehouse tables, delimited text lines,
  ZIP archives, HTML listings, CSV/JSON exports).
- ``operators``: table-level operators (registry, ledger, warehouse analytics,
  reports, ranking).
- ``plans``: end-to-end jobs, one function per named query.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
