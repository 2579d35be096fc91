"""Reading, conforming, registering and writing the marketplace tables."""
