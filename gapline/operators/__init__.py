"""General-purpose DataFrame operators that handle heavily skewed keys."""
