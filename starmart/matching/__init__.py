"""Entity resolution and grouping for dealer codes, names and branches."""
