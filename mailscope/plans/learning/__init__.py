"""Machine learning on mail: scoring, clustering and theme discovery."""
