"""Jobs over a table folder or a log folder, each returning a DataFrame."""
