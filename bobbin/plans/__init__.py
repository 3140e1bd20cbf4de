"""End-to-end jobs over a warehouse folder.

Every job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns
its result as a DataFrame.  Jobs whose purpose is to change stored tables also write them,
under a fresh folder of the shared checkpoint location, and return what they wrote.  Where a
result can be stated in SQL, the module holds that SQL next to the job (``*_SQL``), and the
tests check the job against it on DuckDB.
"""
