"""The warehouse models: staging, intermediate tables, the fact, the dimension and marts."""
