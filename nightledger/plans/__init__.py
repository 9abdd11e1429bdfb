"""Hotel tables and reports.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and apply them to a directory of raw exports.
"""
