"""Named jobs over a data folder.

Every function here takes ``(spark, data_dir)``, reads the Parquet tables it
needs from ``data_dir`` and returns a DataFrame; the operators do the work.
"""
