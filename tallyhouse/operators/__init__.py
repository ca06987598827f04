"""General DataFrame operators, independent of the sales model."""
