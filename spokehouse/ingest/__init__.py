"""Parse landing files into typed rows, upstream of the cleansed sources."""
