"""Readers for raw inputs and writers for warehouse tables."""
