"""Jobs over a folder of landed tables: each takes (spark, root) and returns a DataFrame."""
