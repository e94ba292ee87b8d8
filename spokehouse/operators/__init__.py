"""DataFrame transformations that do not depend on paths or table names."""
