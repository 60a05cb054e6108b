"""Predefined queries over a directory of tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains one
``<table>.parquet`` per table in :mod:`cardrisk.schema`; for plans that need only the six stored
tables it may be a store. It is never modified. Plans that write use a temporary store in shared
scratch space and return the data read back from it.
"""
