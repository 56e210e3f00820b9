"""DataFrame transformations that can be chained with `DataFrame.transform` and write no output."""
