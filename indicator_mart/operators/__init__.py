"""DataFrame transformations that reshape, validate, join and report on indicator rows."""
