"""Column expressions for the feed's file names, dates, numbers and hourly volumes."""
