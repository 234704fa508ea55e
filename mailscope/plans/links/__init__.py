"""Short link resolution and redirect analysis."""
