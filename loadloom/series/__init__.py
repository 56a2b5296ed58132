"""Cleaned time series per source and the feature tables built from them, as lazy DataFrames."""
