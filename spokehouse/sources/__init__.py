"""Data sources and sinks: input definitions, warehouse tables and scratch storage."""
