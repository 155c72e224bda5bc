"""Table-level operators: current state, row changes, table writes, history and data checks."""
