"""Predefined queries over a folder of tables; each takes ``(spark, folder)``.

A query that also publishes auxiliary tables writes them to a working folder on shared storage. Call the
job in ``hearthmark.plans`` or ``hearthmark.streaming`` to choose the output location. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
