"""The hourly feature table and its intermediate steps."""
