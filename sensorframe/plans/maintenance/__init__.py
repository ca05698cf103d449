"""Jobs that relate sensor data to maintenance orders."""
