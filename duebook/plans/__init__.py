"""Batch jobs, grouped by subject area.

Each job is a function of ``(spark, source, settings)`` that returns a DataFrame. ``source`` is a directory
of Parquet views or a :class:`duebook.Views`. Jobs that write data also take ``output``; if it is omitted,
they write to a scratch directory that lasts for the lifetime of the application.
"""
