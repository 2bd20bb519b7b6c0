"""Build, load and query a retail star schema with Spark."""
