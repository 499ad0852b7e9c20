"""Search and maintenance operators. Each takes DataFrames and returns DataFrames."""
