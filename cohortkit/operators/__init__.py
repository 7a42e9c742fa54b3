"""Reports and table builders: each takes DataFrames and returns a lazy DataFrame."""
