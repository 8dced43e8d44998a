"""Monthly payout jobs: reports, data quality checks and intermediate steps.

Every job here and in the sibling packages is called as ``job(spark, source, settings)``, where
``source`` is the directory of input tables, and returns its result as a DataFrame.
"""
