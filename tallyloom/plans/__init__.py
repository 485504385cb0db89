"""End-to-end jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame.
Jobs that must leave files behind (count files, quarantined rows, replaced tables)
write them below the session's shared folder and return the result read back from
what they wrote.
"""
