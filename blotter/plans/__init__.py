"""Jobs: each function reads a folder of tables and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads the tables it needs from ``tables_dir`` (one Parquet file or
folder per table) and returns a lazy DataFrame; nothing is collected.
Jobs that write (exports, merged tables, stream outputs) write under the
shared checkpoint folder and return the written data read back.
"""
