"""DataFrame-to-DataFrame transformations, independent of paths and table names."""
