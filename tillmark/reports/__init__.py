"""Report functions that take a `Shop` and a few parameters and return a DataFrame."""
