"""Column expressions shared by the operators: time keys, padding, bands,
packed records, feed parsing, task parameters and bounded broadcasts."""
