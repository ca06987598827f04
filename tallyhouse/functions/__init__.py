"""Column functions used across the warehouse."""
