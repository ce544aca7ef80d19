"""End-to-end plans that tie the operators together: the Survey handle and the report."""
