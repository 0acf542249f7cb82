"""DataFrame transformations over all symbols at once."""
