"""Jobs: each takes (spark, data_dir) and returns the DataFrame it computes.

The DataFrame-level functions they wrap take DataFrames, so they run on any
table of the same shape, wherever it is stored.
"""
