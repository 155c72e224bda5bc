"""Pure transforms from DataFrames to DataFrames: presentation tables, analyses and checks."""
