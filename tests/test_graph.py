"""Tests for graph algorithms on topologies random data lacks: long chains, cycles and cliques."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import pytest

from forgepulse.graph.communities import developer_communities, find_communities
from forgepulse.graph.components import find_talent_networks
from forgepulse.graph.distances import distance_to_keywords
from forgepulse.graph.trees import find_roots
from forgepulse.plans.joins import repeated_join
from tests.support import fetch_sql_rows, to_multiset, make_df, rows

REVIEW_PAIRS_SQL = """SELECT DISTINCT least(username, author), greatest(username, author)
                  FROM (SELECT username, payload ->> '$.pull_request.user.login' AS author
                        FROM kept WHERE event_type = 'PullRequestReviewEvent' AND by_person)
                  WHERE author <> username AND NOT ends_with(author, '[bot]')"""


def make_chain_links(length: int) -> list[tuple[str, str]]:
    """Return (user, repository) edges for a chain in which adjacent users share a repository."""
    return [
        (f"dev{n + offset:03}", f"repo{n}")
        for n in range(length - 1)
        for offset in (0, 1)
    ]


def test_long_chain_forms_one_connected_component(spark):
    links = make_df(
        spark, [*make_chain_links(300), ("loner", "own")], "username", "repo_name"
    )
    networks = to_multiset(
        find_talent_networks(links), "network", "people_count", "repo_count"
    )
    assert networks == {("dev000", 300, 299): 300, ("loner", 1, 1): 1}


def test_distance_counts_hops_and_breaks_ties_by_smallest_login(spark):
    extra_links = [("dev000", "x/Top"), ("dev008", "y/top"), ("loner", "own")]
    links = make_df(spark, make_chain_links(9) + extra_links, "username", "repo_name")
    assert sorted(rows(distance_to_keywords(links, ["top"]))) == [
        *(
            (f"dev{n:03}", min(n, 8 - n), "dev000" if n <= 4 else "dev008")
            for n in range(9)
        ),
        ("loner", None, None),
    ]


def test_breadth_first_search_progressively_prunes_links(spark):
    hub_links = [(f"fan{n}", repo) for n in range(500) for repo in ("x/top", "x/docs")]
    links = make_df(
        spark,
        [*hub_links, ("dev000", "x/docs"), *make_chain_links(10)],
        "username",
        "repo_name",
    )
    link_counts = []

    def spy_repeated_join(df, key):
        link_counts.append(df.count())
        return repeated_join(df, key)

    with mock.patch("forgepulse.graph.distances.repeated_join", spy_repeated_join):
        hops_by_user = dict(
            rows(distance_to_keywords(links, ["top"]), "username", "hops")
        )
    assert [hops_by_user[f"dev{n:03}"] for n in range(10)] == list(range(1, 11))
    assert link_counts[::2] == [1019, 14, 8, 2]


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 500)]
    cyclic = list(pairwise([1005, 1004, 1000, 1001, 1002, 1003, 1000]))
    roots = find_roots(make_df(spark, chain + cyclic, "node", "parent"))
    assert to_multiset(roots) == Counter(
        [(*edge, 0, edge[0]) for edge in chain]
        + [(*edge, None, None) for edge in cyclic]
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abcdef"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])]
    communities = find_communities(
        make_df(spark, edges + edges[:3], "source", "target")
    )
    assert dict(rows(communities, "node", "community")) == {
        node: clique[0] for clique in cliques for node in clique
    }


@pytest.mark.parametrize(
    ("dataset", "at_least"), [("large_dir", 0.8), ("awkward_dir", 0.1)]
)
def test_communities_are_connected_and_meet_modularity_threshold(
    spark, request, dataset, at_least
):
    data_dir = request.getfixturevalue(dataset)
    edges = fetch_sql_rows(data_dir, REVIEW_PAIRS_SQL)
    result = rows(developer_communities(spark, data_dir))
    community = {login: label for login, _, label in result}
    assert {login: degree for login, degree, _ in result} == Counter(sum(edges, ()))
    internal_edges = [(a, b) for a, b in edges if community[a] == community[b]]
    neighbours = defaultdict(set)
    for a, b in internal_edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = set(community.values())
    while (
        frontier := {node for login in frontier for node in neighbours[login]} - visited
    ):
        visited = visited | frontier
    assert visited == community.keys()
    assert all(
        label <= login and community[label] == label
        for login, label in community.items()
    )
    volumes = Counter(community[node] for edge in edges for node in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert len(internal_edges) / len(edges) - expected_fraction >= at_least


def test_communities_are_independent_of_edge_order(spark, awkward_dir):
    edges = [(b, a) for a, b in reversed(fetch_sql_rows(awkward_dir, REVIEW_PAIRS_SQL))]
    reordered = find_communities(
        make_df(spark, edges, "source", "target").repartition(5)
    )
    assert to_multiset(reordered) == to_multiset(
        developer_communities(spark, awkward_dir)
    )


def test_empty_input_returns_no_communities(spark, empty_dir):
    assert rows(developer_communities(spark, empty_dir)) == []
