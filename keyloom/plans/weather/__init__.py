"""Weather stations and their hourly readings."""
