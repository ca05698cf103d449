"""Data quality jobs that measure the completeness, timeliness and plausibility of the feeds."""
