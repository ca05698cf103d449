"""Fleet reports across sites and machine kinds."""
