"""DataFrame transformations for the forecast pipeline, from event feeds to report tables."""
