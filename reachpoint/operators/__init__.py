"""DataFrame-to-DataFrame transformations that do not store their own results."""
