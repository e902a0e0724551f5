"""Health area boundary editions, reporting hierarchy and annual returns."""
