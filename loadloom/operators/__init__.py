"""Dataset-agnostic DataFrame transformations.

Time series operators take ``keys``, the columns that identify a series. With no keys, the whole
table is treated as one series. Event time is read from the ``timestamp`` column.
"""
