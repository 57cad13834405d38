"""Batch jobs that read files or stored tables, apply the operators and commit the results to a warehouse."""
