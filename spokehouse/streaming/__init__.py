"""Structured Streaming jobs that update tables as source files arrive.

Trips can arrive weeks late and must not be dropped, so there are no watermarks. Spark's state store
holds only state that is bounded by the calendar or the fleet size. Where state would grow with
every trip, the target table serves as the state, and each micro-batch is merged into the affected
partitions.
"""
