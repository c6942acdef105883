"""Change data capture (CDC): sync the warehouse's raw tables with their sources."""
