"""DataFrame -> DataFrame transformations, one module per area of the build."""
