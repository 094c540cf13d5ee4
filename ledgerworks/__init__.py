"""ledgerworks: stock-ledger analytics on Apache Spark.

Current stock is never stored: it is derived from an append-only ledger of
receipts (``IN``) and issues (``OUT``) joined to product and warehouse tables.
Every report is a lazy DataFrame built from the DataFrame API, so Catalyst
prunes columns, pushes filters into the Parquet scan and picks join strategies,
and the same code runs on a laptop or on a large cluster.

Layout:

* ``schema``     declared table schemas and load rules
* ``sources``    readers and writers for the stored tables (Parquet, JDBC)
* ``functions``  column expressions shared by the reports and the loaders
* ``operators``  reusable distributed building blocks (dedup, prefix scans,
                 dense numbering, connected components, ...)
* ``plans``      the reports and jobs themselves
* ``streaming``  Structured Streaming versions of the reports and the loader
"""

__version__ = "0.1.0"
