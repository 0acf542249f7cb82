"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

Queries that write output run their job in a new scratch directory; call the job directly to choose
the location. Each ``*_sql`` module is an independent DuckDB SQL reference implementation of the
corresponding query module.
"""
