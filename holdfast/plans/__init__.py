"""Jobs that read tables, apply the operators and write tables."""
