"""The ledger reports and jobs.

Each report is a function of DataFrames returning a lazy DataFrame; each has a
companion ``*_job(spark, root, ...)`` that reads the stored tables under
``root`` and runs it.
"""
