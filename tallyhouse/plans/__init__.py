"""The warehouse's models and jobs, composed from the general operators."""
