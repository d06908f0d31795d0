"""Data contracts for Spark tables.

Declare what a table must satisfy (columns, completeness, types, formats,
ranges, allowed values, volume, uniqueness) and check any DataFrame against
it with shared Spark aggregations.  Results, offending values and rows,
profiles and comparisons all come back as DataFrames.
"""

__version__ = "0.1.0"
