"""Mail traffic profiles, streaming counts and approximate aggregates."""
