"""DataFrame operators: each takes and returns DataFrames and shares logic between batch and streams."""
