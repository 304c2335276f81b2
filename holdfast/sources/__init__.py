"""Reading and writing tables, reports, run history and intermediate results."""
