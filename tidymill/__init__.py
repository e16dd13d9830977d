"""Spark jobs that transform raw exports into clean tables and ranked reports.

``finance``, ``surveys``, ``policies`` and ``text`` contain the batch jobs, and ``streaming`` their
streaming equivalents. All are built from ``functions`` (column expressions), ``operators`` (DataFrame
transformations), ``sources`` (readers and writers) and ``plans`` (execution plan tuning).
"""

__version__ = "0.1.0"
