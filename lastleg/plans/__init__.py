"""End-to-end batch jobs, and named queries that expose each step of the rating calculation."""
