"""Reports on ridership, stations, routes, the fleet and the weather.

Inputs are admitted staged trips from ``read_admitted_trips`` and valid staged weather reports from
``read_valid_reports``. Duplicate rows are counted individually.
"""
