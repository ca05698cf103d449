"""Jobs that score readings and hourly aggregates against a baseline and track drift."""
