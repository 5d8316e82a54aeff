"""End-to-end jobs that take paths, validate inputs, write outputs and report on the results."""
