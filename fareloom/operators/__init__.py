"""DataFrame transformations, each processing all routes in a single query plan."""
