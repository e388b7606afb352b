"""MLlib models that predict price gains from a report's ratios."""
