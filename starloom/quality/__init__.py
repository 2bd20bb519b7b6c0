"""Data quality checks to run before and after a load. The load itself assumes valid input and does no cleaning."""
