"""Transformations for the eight warehouse tables, and the build that publishes them."""
