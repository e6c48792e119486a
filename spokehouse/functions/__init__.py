"""Column expressions that define the warehouse's business rules, shared by all jobs."""
