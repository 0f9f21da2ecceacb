"""DataFrame → DataFrame transformations over the plant feeds."""
