"""Star schema builds: full, resumed after an interruption, or downstream of a changed source."""
