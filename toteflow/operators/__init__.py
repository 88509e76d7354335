"""DataFrame-to-DataFrame transformations for the warehouse. Operators do not publish their results."""
