"""Star schema models: staging views, the calendar, dimensions and facts."""
