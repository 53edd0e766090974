"""Batch jobs. Each is a function that takes ``(spark, source)`` plus keyword options and returns a DataFrame.

``source`` is a folder of Parquet tables, or a mapping from table name to path or DataFrame. Jobs that write data take
an ``output`` folder, whose layout is described in ``panelcast.sources.workspace``.
"""
