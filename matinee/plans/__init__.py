"""Named queries: functions that take ``(spark, data_dir)`` and run an operator or job on a directory of tables.

Each ``<topic>_sql`` module defines the equivalent DuckDB SQL queries; the tests compare the results.
"""
