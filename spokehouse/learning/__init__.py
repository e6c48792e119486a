"""ML models trained on eligible trips: demand, trip duration, rider type and station type."""
