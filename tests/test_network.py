"""Tests for the graph algorithms against brute-force results and on adversarial graphs."""

import heapq
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random
from statistics import median_low

import numpy as np
import pytest

from spokehouse.network.communities import (
    detect_communities,
    run_station_communities,
    detect_station_communities,
)
from spokehouse.network.components import find_station_components
from spokehouse.network.edges import symmetrize_edges
from spokehouse.network.neighbours import find_nearest_neighbours, recover_stations
from spokehouse.network.pagerank import run_station_pagerank, compute_station_pagerank
from spokehouse.network.travel_times import (
    run_station_travel_times,
    compute_station_travel_times,
)
from spokehouse.operators import nearest
from tests.comparing import query_admitted_trips, assert_same_rows
from tests.rows import make_trip_between, create_df_from_columns, make_staged_trips


def query_routes(source_dir, condition):
    columns = (
        "start_station_id AS a, end_station_id AS b, tripduration_seconds AS seconds"
    )
    return query_admitted_trips(source_dir, columns, condition)


def assert_exact_pagerank(result, edges):
    stations = sorted({station for edge in edges for station in edge})
    num_nodes = len(stations)
    adjacency = np.zeros((num_nodes, num_nodes))
    for start, end in edges:
        adjacency[stations.index(end), stations.index(start)] += 1
    departures = adjacency.sum(axis=0)
    arrivals = adjacency.sum(axis=1)
    transition = np.where(
        departures > 0, adjacency / np.maximum(departures, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )

    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == list(zip(stations, departures, arrivals))
    assert [row.score for row in rows] == pytest.approx(expected, rel=0.001)
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-12)


def test_pagerank_matches_exact_solution_within_tolerance(spark, source_dir):
    edges = [route[:2] for route in query_routes(source_dir, "a <> b")]
    assert_exact_pagerank(run_station_pagerank(spark, source_dir), edges)


def test_pagerank_handles_dangling_nodes_and_directed_cycles(spark):
    edges = [
        *pairwise(range(12)),
        (11, 9),
        (20, 21),
        (21, 20),
        (22, 20),
        (3, 30),
        (3, 30),
    ]
    trips = make_staged_trips(
        spark, [make_trip_between(*edge) for edge in [*edges, (5, 5), (40, None)]]
    )
    assert_exact_pagerank(compute_station_pagerank(trips), edges)


def test_long_chain_is_one_component_and_isolated_nodes_are_singletons(spark):
    chain = Random(3).sample(range(-100, 400), 500)
    edges = [*pairwise(chain), (900, 900), (None, 901)]
    trips = make_staged_trips(spark, [make_trip_between(*edge) for edge in edges])
    assert_same_rows(
        find_station_components(trips),
        [*((station, -100, 500) for station in chain), (900, 900, 1), (901, 901, 1)],
    )


def test_travel_times_match_dijkstra(spark, source_dir):
    trips = query_routes(source_dir, "a <> b AND seconds > 0")
    durations = defaultdict(lambda: defaultdict(list))
    for start, end, seconds in trips:
        durations[start][end].append(seconds)
    departures = Counter(start for start, _, _ in trips)
    origin = min(departures, key=lambda station: (-departures[station], station))

    shortest, queue = {}, [(0, 0, origin)]
    while queue:
        seconds, hops, station = heapq.heappop(queue)
        if station not in shortest:
            shortest[station] = (seconds, hops)
            for end, times in durations[station].items():
                heapq.heappush(queue, (seconds + median_low(times), hops + 1, end))

    stations = {station for trip in trips for station in trip[:2]}
    assert_same_rows(
        run_station_travel_times(spark, source_dir),
        [
            (station, origin, *shortest.get(station, (None, None)))
            for station in stations
        ],
    )


def test_travel_times_use_fastest_path_and_break_ties_by_fewest_hops(spark):
    edges = [
        *((a, b, 10) for a, b in pairwise(range(24))),
        (0, 23, 999),
        (0, 2, 20),
        (50, 0, 5),
    ]
    trips = make_staged_trips(
        spark,
        [
            make_trip_between(a, b, tripduration_seconds=seconds)
            for a, b, seconds in edges
        ],
    )
    assert_same_rows(
        compute_station_travel_times(trips).filter("station_id IN (0, 2, 23, 50)"),
        [(0, 0, 0, 0), (2, 0, 20, 1), (23, 0, 230, 22), (50, 0, None, None)],
    )


def test_detects_planted_communities_despite_hub_node(spark):
    communities = [range(first, first + 8) for first in (10, 20, 30, 40)]
    internal_edges = [
        edge for community in communities for edge in combinations(community, 2)
    ]
    hub_edges = [(station, 99) for community in communities for station in community]
    edges = [
        *internal_edges,
        *internal_edges,
        *hub_edges,
        *hub_edges,
        (70, 70),
        (71, None),
    ]
    result = detect_station_communities(
        make_staged_trips(spark, [make_trip_between(*edge) for edge in edges])
    )
    expected = [
        (station, community[0]) for community in communities for station in community
    ]
    assert_same_rows(
        result.filter("station_id <> 99").select("station_id", "district_id"),
        [*expected, (70, 70), (71, 71)],
    )


@pytest.mark.parametrize("dominant", [0, 1_000_000])
def test_modularity_is_locally_optimal_even_with_dominant_edge(spark, dominant):
    rng = Random(3)
    weights = {
        edge: rng.randint(1, 9)
        for edge in rng.sample([*combinations(range(30), 2)], 70)
    }
    weights |= {(0, 0): 40, (50, 51): dominant + 1}
    source, target = zip(*weights)
    edges = symmetrize_edges(
        create_df_from_columns(
            spark, source=source, target=target, weight=[*weights.values()]
        )
    )
    detected = {row.node: row.district for row in detect_communities(edges).collect()}

    def compute_scaled_modularity(membership):
        volumes, internal_weight = Counter(), 0
        for (src, dst), weight in weights.items():
            volumes[membership[src]] += weight
            volumes[membership[dst]] += weight
            internal_weight += 2 * weight * (membership[src] == membership[dst])
        return internal_weight * volumes.total() - sum(
            volume**2 for volume in volumes.values()
        )

    labels = set(detected.values())
    moves = [
        detected | {node: label} for node in detected for label in [*labels, "alone"]
    ]
    merges = [
        {n: a if label == b else label for n, label in detected.items()}
        for a, b in combinations(labels, 2)
    ]
    assert max(
        map(compute_scaled_modularity, moves + merges)
    ) <= compute_scaled_modularity(detected)


def test_nearest_search_prunes_candidates_for_points_far_from_dense_cluster(
    spark, monkeypatch
):
    lat, lon = zip(*product(np.linspace(0, 1, 40).tolist(), repeat=2))
    dense_points = create_df_from_columns(spark, point_id=range(1600), lat=lat, lon=lon)
    searched_cells = []
    original_cells_to_search = nearest._cells_to_search

    def spy_cells_to_search(*args):
        searched_cells.append(original_cells_to_search(*args))
        return searched_cells[-1]

    monkeypatch.setattr(nearest, "_cells_to_search", spy_cells_to_search)
    result = nearest.find_nearest_points(
        create_df_from_columns(spark, lat=[-20.0, 30.0], lon=[-20.0, 30.0]),
        dense_points,
    )
    assert_same_rows(result.select("lat", "point_id"), [(-20.0, 0), (30.0, 1599)])
    assert sum(row.points for row in searched_cells[0].collect()) < 200


def test_missing_station_is_imputed_from_nearest_within_max_distance(spark):
    stations = create_df_from_columns(
        spark,
        station_id=[5, 4, 3, 2],
        lat=[40.0, 40.0, 40.003, 0.0],
        lon=[-60.0] * 3 + [0.0],
    )
    rows = [
        make_trip_between(None, None, start_lat=40.001),
        make_trip_between(None, 1, start_lat=0.0, start_lng=0.0),
        make_trip_between(1, 2),
    ]
    assert_same_rows(
        recover_stations(make_staged_trips(spark, rows), stations)[
            "trip_end", "status", "station_id", "distance_km"
        ],
        [
            ("start", "MATCHED", 4, 6371 * np.radians(0.001)),
            ("end", "NO_STATION", None, None),
            ("start", "NO_POSITION", None, None),
        ],
    )


def test_most_trips_stay_within_their_community(spark, sample_dir):
    rows = run_station_communities(spark, sample_dir).collect()
    membership = {row.station_id: row.district_id for row in rows}
    volumes, internal_weights = Counter(), Counter()
    for start, end, _ in query_routes(sample_dir, "a IS NOT NULL AND b IS NOT NULL"):
        volumes.update([membership[start], membership[end]])
        internal_weights[membership[start]] += 2 * (
            membership[start] == membership[end]
        )
    null_model_share = sum((n / volumes.total()) ** 2 for n in volumes.values())
    modularity = internal_weights.total() / volumes.total() - null_model_share

    assert len(membership) == len(rows)
    assert modularity > 0.55 and internal_weights.total() > 0.7 * volumes.total()
    for row in rows:
        share = internal_weights[row.district_id] / volumes[row.district_id]
        assert row.district_inside_share == pytest.approx(share)


def test_neighbours_are_exact_for_dense_sparse_polar_and_antimeridian_points(spark):
    rng = Random(5)
    positions = [
        *((40 + rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(300)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)),
        *((rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(10)),
        *((rng.uniform(0, 0.1), rng.choice([-179.99, 179.99])) for _ in range(10)),
        *((-90.0, float(lon)) for lon in range(6)),
        *[(0.0, 0.0)] * 150,
    ]
    rng.shuffle(positions)
    lat, lon = np.radians(positions).T
    points = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    expected = []
    for station, point in enumerate(points):
        distances_km = (
            2
            * 6371
            * np.arcsin(np.minimum(1, np.linalg.norm(points - point, axis=1) / 2))
        )
        neighbours = np.argsort(distances_km.round(6), kind="stable").tolist()
        neighbours.remove(station)
        expected += [
            (station, rank, neighbour, float(distances_km[neighbour]))
            for rank, neighbour in enumerate(neighbours[:3], 1)
        ]

    lats, lons = zip(*positions, (None, 0.0), (91.0, 0.0), (float("nan"), 0.0))
    stations = create_df_from_columns(
        spark, station_id=range(len(lats)), lat=lats, lon=lons
    )
    assert_same_rows(find_nearest_neighbours(stations), expected)


def test_two_antipodal_stations_are_each_others_only_neighbour(spark):
    stations = create_df_from_columns(
        spark, station_id=[1, 2], lat=[10.0, -10.0], lon=[0.0, 180.0]
    )
    assert_same_rows(
        find_nearest_neighbours(stations).drop("distance_km"), [(1, 1, 2), (2, 1, 1)]
    )
