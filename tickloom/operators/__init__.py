"""DataFrame-to-DataFrame transformations, independent of paths, topics and databases."""
