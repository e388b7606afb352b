"""DataFrame transformations that handle heavily skewed keys."""
