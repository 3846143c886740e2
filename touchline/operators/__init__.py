"""DataFrame -> DataFrame building blocks, grouped by subject."""
