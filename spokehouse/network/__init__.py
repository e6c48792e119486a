"""Graph algorithms on the station network, with edges defined by trips or by distance.

Trips are aggregated to one weighted edge per station pair in a single scan. The algorithms then
iterate over those edges with joins and aggregations, checkpointing their state to shared storage
so that query plans stay short and losing an executor requires recomputing at most one step.
"""
