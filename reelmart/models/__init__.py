"""The warehouse models: staging, clean videos, the category dimension and the marts."""
