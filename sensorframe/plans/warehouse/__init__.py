"""Jobs that keep the warehouse feature table up to date."""
