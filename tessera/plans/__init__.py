"""The analyses, as functions from DataFrames to a lazy DataFrame."""
