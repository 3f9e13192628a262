"""Read raw inputs, and store and register tables."""
