"""Dashboard and analytical queries over the taxpayer registry.

Functions take the ``taxpayers`` and ``presence`` tables, or raw ``listings`` when attribute history is
needed. Duplicate presence rows are counted once unless a column indicates otherwise. Unpartitioned
windows are only applied to data with one row per month.
"""
