"""Test coverage, set covers and sites against brute force on chains, hubs and roaming tags."""

import random
from collections import defaultdict

import numpy as np
import pytest

from dewline.operators.components import connected_components
from dewline.operators.coverage import gateway_coverage, minimal_gateway_cover
from dewline.operators.overlaps import OverlapSearch
from dewline.operators.sites import gateway_sites
from dewline.plans import network
from tests.compare import run_sql
from tests.rows import devices, make_df, measurements, collect_records, values

pytestmark = pytest.mark.usefixtures("spark")


def make_test_links() -> list[tuple[str, str]]:
    """Return (tag, gateway) edges: a chain, a random graph, three roaming tags, an isolated pair."""
    rng = random.Random(11)
    chain = [(f"C{n}", f"K{n + step:02}") for n in range(40) for step in (0, 1)]
    random_links = [
        (f"T{n}", f"G{g:02}")
        for n in range(30)
        for g in rng.sample(range(30), 1 + n % 3)
    ]
    roaming_links = [
        (f"R{n}", f"G{g:02}") for n in range(3) for g in rng.sample(range(36), 20)
    ]
    return [*chain, *random_links, *roaming_links, ("K00", "LONE")]


def make_devices_and_measurements(links):
    """Return two measurements per link and a devices table with one extra, inactive device."""
    rows = ({"device_fk": key} for key in [*range(1, len(links) + 1)] * 2)
    return measurements(*rows), devices(*links, ("C0", "SILENT"))


def tags_by_gateway(links) -> dict[str, set[str]]:
    tags = defaultdict(set)
    for tag, gateway in links:
        tags[gateway].add(tag)
    return tags


def exclusive_tags(gateway: str, gateways, tags) -> set[str]:
    return tags[gateway].difference(
        *(tags[other] for other in gateways if other != gateway)
    )


@pytest.mark.parametrize("roamer_gateways", [1, 8, 100])
def test_coverage_is_exact_for_any_roaming_threshold(roamer_gateways):
    links = make_test_links()
    tags, expected = tags_by_gateway(links), []
    for gateway in sorted(tags):
        neg_overlap, backup = min(
            (-len(tags[gateway] & tags[g]), g) for g in tags if g != gateway
        )
        num_exclusive = len(exclusive_tags(gateway, tags, tags))
        expected.append(
            (
                gateway,
                len(tags[gateway]),
                num_exclusive,
                backup if neg_overlap else None,
                -neg_overlap,
            )
        )
    result = gateway_coverage(*make_devices_and_measurements(links), roamer_gateways)
    assert values(result, *result.columns) == expected


def test_most_pairs_are_pruned_when_gateways_have_different_roaming_tags():
    rng = random.Random(12)
    links = [
        (tag, gateway) for tag in range(20) for gateway in rng.sample(range(2000), 1000)
    ]
    incidence = np.zeros((20, 2000), int)
    incidence[*zip(*links, strict=True)] = 1
    overlaps = incidence.T @ incidence * (1 - np.eye(2000, dtype=int))

    search = OverlapSearch(make_df({"member": "int", "owner": "int"}, links))
    result = values(search.best_partners(), "other", "overlap", by="owner")
    assert result == list(
        zip(overlaps.argmax(axis=1), overlaps.max(axis=1), strict=True)
    )
    assert search.compared < 0.1 * overlaps.size


def assert_minimal_cover(rows: list[dict], links) -> None:
    tags = tags_by_gateway(links)
    selected = [row["gateway_id"] for row in rows if row["keep"]]
    assert sorted(row["gateway_id"] for row in rows) == sorted(tags)
    assert set().union(*(tags[gateway] for gateway in selected)) == {
        tag for tag, _ in links
    }
    assert all(exclusive_tags(gateway, selected, tags) for gateway in selected)
    for row in rows:
        assert row["tags"] == len(tags[row["gateway_id"]])
        assert row["essential"] == bool(exclusive_tags(row["gateway_id"], tags, tags))


def test_synthetic_graph_cover_is_minimal_and_ignores_row_order():
    links = make_test_links()
    cover = collect_records(
        minimal_gateway_cover(*make_devices_and_measurements(links)), "gateway_id"
    )
    assert_minimal_cover(cover, links)
    assert (
        collect_records(
            minimal_gateway_cover(*make_devices_and_measurements(links[::-1])),
            "gateway_id",
        )
        == cover
    )


def test_fleet_cover_is_minimal(spark, large_data):
    links = run_sql(
        """SELECT DISTINCT upper(device_id), upper(gateway_id)
        FROM measurements JOIN devices d ON d.id = device_fk""",
        large_data,
    )
    cover = collect_records(network.minimal_gateway_cover(spark, large_data))
    assert_minimal_cover(cover, [tuple(row.values()) for row in links.to_pylist()])


def test_connected_components_raises_when_max_passes_is_exceeded():
    chain_df = make_df({"a": "int", "b": "int"}, [(n, n + 1) for n in range(50)])
    with pytest.raises(RuntimeError, match="edges are left"):
        connected_components(chain_df, max_passes=1)


def test_sites_match_connected_components():
    links = make_test_links()
    tags, expected = tags_by_gateway(links), []
    for _, gateway in links:
        site, site_tags = {gateway}, set()
        while site_tags != (
            site_tags := set().union(*(tags[member] for member in site))
        ):
            site = {other for other in tags if tags[other] & site_tags}
        expected.append((min(site), len(site), len(site_tags)))
    mixed_case = [
        (t.lower(), g.lower()) if n % 2 else (t, g) for n, (t, g) in enumerate(links)
    ]
    result = gateway_sites(devices(*mixed_case))
    assert values(result, "site", "site_gateways", "site_tags", by="id") == expected
