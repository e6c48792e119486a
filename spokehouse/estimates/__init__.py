"""Approximate analytics with stated error bounds, using sketches and samples of admitted trips."""
