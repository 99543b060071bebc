"""DataFrame-to-DataFrame table operators."""
