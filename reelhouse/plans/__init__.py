"""Composed jobs over the listing tables."""
