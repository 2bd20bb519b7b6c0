"""The retail model: thirteen staging tables, six dimensions, six facts, and the jobs that write them."""
