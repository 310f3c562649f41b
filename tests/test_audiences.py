"""Tests overlap searches against brute force with high-degree users, identical sets and hot keys."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from forgepulse.definitions import build_report_sql
from forgepulse.operators.related_repos import find_related_repos
from forgepulse.operators.similar_people import approx_similar_users, similar_people
from tests.support import to_multiset, make_df, results_of, rows, run_sql


@pytest.fixture(scope="module")
def repos_of() -> dict[str, set[str]]:
    rng = Random(4)
    repos = [f"repo{n}" for n in range(60)]
    repos_by_user = {
        f"dev{n}": set(rng.sample(repos[:25], rng.randint(1, 5))) for n in range(70)
    }
    repos_by_user |= {
        f"fan{n}": {"hit", *rng.sample(repos[:6], rng.randint(2, 5))} for n in range(40)
    }
    repos_by_user |= {
        f"hub{n}": set(rng.sample(repos, size))
        for n, size in enumerate((60, 55, 40, 12))
    }
    repos_by_user |= {f"ring{n}": set(repos[30:35]) for n in range(5)}
    return repos_by_user | {
        "just in": set(repos[40:46]),
        "its match": set(repos[40:50]),
    }


def make_links_df(spark, repos_by_user: dict[str, set[str]]):
    pairs = [(login, repo) for login, repos in repos_by_user.items() for repo in repos]
    return make_df(spark, pairs, "username", "repo_name")


def brute_force_related_repos(
    repos_by_user: dict[str, set[str]], min_shared: int
) -> Counter:
    users_by_repo = defaultdict(set)
    for login, repos in repos_by_user.items():
        for repo in repos:
            users_by_repo[repo].add(login)
    expected = []
    for repo, users in users_by_repo.items():
        candidates = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_repo,
                len(users & other_users),
            )
            for other_repo, other_users in users_by_repo.items()
            if other_repo != repo and len(users & other_users) >= min_shared
        )
        for rank, (neg_jaccard, other_repo, num_shared) in enumerate(
            candidates[:5], start=1
        ):
            expected.append((repo, rank, other_repo, num_shared, -neg_jaccard))
    return Counter(expected)


@pytest.mark.parametrize(
    ("block_size", "min_shared"), [(999, 2), (10, 2), (1, 2), (9, 1), (25, 3)]
)
def test_related_repos_match_brute_force_for_any_block_size(
    spark, repos_of, block_size, min_shared
):
    result_df = find_related_repos(
        make_links_df(spark, repos_of), 5, min_shared, block_size
    )
    assert to_multiset(result_df) == brute_force_related_repos(repos_of, min_shared)


def test_intermediate_rows_scale_linearly_with_crawler_links(spark):
    rng = Random(5)
    for num_repos in (500, 2000):
        repos = [f"repo{n}" for n in range(num_repos)]
        crawlers = {
            f"crawler{n}": set(rng.sample(repos, num_repos * 3 // 10))
            for n in range(40)
        }
        with (
            results_of("forgepulse.operators.related_repos.tiled_join") as tile_inputs,
            results_of("pyspark.sql.group.GroupedData.applyInArrow") as tile_outputs,
        ):
            actual = to_multiset(find_related_repos(make_links_df(spark, crawlers)))
        assert tile_inputs[0].count() + tile_outputs[0].count() < 25 * num_repos
        assert actual == brute_force_related_repos(crawlers, 2)


@pytest.mark.parametrize("threshold", [0.6, 0.3, 1.0])
def test_finds_each_similar_user_pair_exactly_once(spark, repos_of, threshold):
    eligible = sorted(
        (login, repos) for login, repos in repos_of.items() if len(repos) >= 4
    )
    expected = [
        (login_a, login_b, len(a & b), len(a & b) / len(a | b))
        for (login_a, a), (login_b, b) in combinations(eligible, 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    result_df = similar_people(
        make_links_df(spark, repos_of), threshold, miss_rate=1e-4
    )
    assert to_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("dataset", ["awkward_dir", "large_dir", "empty_dir"])
def test_approx_similar_users_has_no_false_positives_and_90_percent_recall(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact_pairs = run_sql(
        build_report_sql("forgepulse.operators", "approx_similar_users"), data_dir
    )[2]
    approx_pairs = to_multiset(approx_similar_users(spark, data_dir))
    assert approx_pairs <= Counter(exact_pairs) and approx_pairs.total() >= 0.9 * len(
        exact_pairs
    )


def test_candidate_pairs_stay_bounded_when_users_share_a_small_repo_pool(spark):
    links_df = spark.range(160_000).selectExpr(
        "string(id div 8) AS username", "string(pmod(xxhash64(id), 200)) AS repo_name"
    )
    with results_of("forgepulse.operators.similar_people.tiled_join") as joined_dfs:
        assert all(
            jaccard >= 0.6
            for (jaccard,) in rows(similar_people(links_df.distinct()), "jaccard")
        )
    assert joined_dfs[0].count() < 2_000_000


def test_two_users_linked_to_every_repo_do_not_make_search_quadratic(spark):
    links_df = spark.range(100_000).selectExpr(
        "string(id % 2) AS username", "string(id div 2) AS repo_name"
    )
    assert find_related_repos(links_df).filter("jaccard = 1").count() == 50_000 * 5


def test_users_sharing_only_three_popular_repos_are_not_matched(spark):
    links_df = spark.range(500_000).selectExpr(
        "string(id div 5) AS username",
        "if(id % 5 < 3, string(id % 5), 'own' || id) AS repo_name",
    )
    assert similar_people(links_df).isEmpty()
