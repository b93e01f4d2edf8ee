"""Test connected components, community detection and PageRank on synthetic graphs and the provider network."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

from claimlake.analytics.network import network_components, referral_rank
from claimlake.models.dataset import ClaimsDataset
from claimlake.operators.communities import find_communities
from claimlake.operators.components import connected_components
from claimlake.operators.overlap import find_connecting_pairs
from claimlake.operators.pagerank import Bundles, pagerank
from claimlake.queries import providers
from claimlake.queries.catalog import load_duckdb_sql
from claimlake.session import materialize
from tests import brute_force
from tests.compare import assert_same_rows, to_tuples, run_sql


def make_materialized_df(spark, rows, schema: str):
    return materialize(spark.createDataFrame(rows, schema), "test-rows")


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(900, 950)),
        (2000, 2000),
    ]
    component_by_node = brute_force.components(edges)
    sizes = Counter(component_by_node.values())
    expected = [
        (node, label, sizes[label]) for node, label in component_by_node.items()
    ]
    assert_same_rows(
        connected_components(make_materialized_df(spark, edges, "a long, b long")),
        expected,
    )


def test_find_communities_recovers_each_clique_in_a_ring(spark):
    # Each node has a single most similar neighbour, so the cliques must be built by merging pairs.
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [
        (a, b, 3, 0.9 if a // 2 == b // 2 else 0.5)
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(clique[-1], clique.stop % 24, 1, 0.1) for clique in cliques]
    communities_df = find_communities(
        make_materialized_df(
            spark, edges, "a long, b long, weight long, similarity double"
        )
    )
    assert_same_rows(
        communities_df, [(node, clique[0], 6) for clique in cliques for node in clique]
    )


def test_pagerank_conserves_total_rank_without_dangling_nodes(spark):
    edges = Counter({(0, 1): 1, (1, 2): 1, (2, 0): 1, (2, 1): 3})
    edges_df = make_materialized_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "source long, target long, weight long",
    )
    ranks_df = pagerank(
        edges_df.withColumnRenamed("source", "node"), edges_df, iterations=3
    )
    assert_same_rows(ranks_df, brute_force.pagerank({0, 1, 2}, edges, iterations=3))


def test_pagerank_with_bundled_edges_matches_explicit_edges(spark):
    nodes = set(range(9))
    edges = Counter({(0, 1): 2, (1, 2): 1, (5, 7): 1})
    bundles = {"wide": ([0, 1, 2, 3], [2, 3, 4, 5]), "self": ([6], [6])}
    sources_df, targets_df = (
        make_materialized_df(
            spark,
            [
                (name, node)
                for name, endpoints in bundles.items()
                for node in endpoints[side]
            ],
            "bundle string, node long",
        )
        for side in (0, 1)
    )
    ranks_df = pagerank(
        make_materialized_df(spark, [(node,) for node in nodes], "node long"),
        make_materialized_df(
            spark,
            [(*edge, weight) for edge, weight in edges.items()],
            "source long, target long, weight long",
        ),
        Bundles(sources_df, targets_df),
        iterations=4,
    )
    edges.update(
        (a, b)
        for endpoints in bundles.values()
        for a, b in product(*endpoints)
        if a != b
    )
    assert_same_rows(ranks_df, brute_force.pagerank(nodes, edges, iterations=4))


def expected_referral_ranks(tables_dir: str) -> list[tuple]:
    visits_sql = (
        "SELECT patient_id, claims_start_date, provider_physician_npi FROM ({})".format(
            load_duckdb_sql("stg_carrier")
        )
    )
    npis_by_visit, edges = defaultdict(set), Counter()
    for patient_id, visit_date, npi in run_sql(tables_dir, visits_sql):
        if visit_date is not None and npi is not None:
            npis_by_visit[patient_id, visit_date].add(npi)
    for visit, next_visit in pairwise(sorted(npis_by_visit)):
        if visit[0] == next_visit[0] and (next_visit[1] - visit[1]).days <= 30:
            edges.update(
                (a, b)
                for a, b in product(npis_by_visit[visit], npis_by_visit[next_visit])
                if a != b
            )
    return brute_force.pagerank(set().union(*npis_by_visit.values()), edges)


def test_referral_rank(spark, tables):
    assert_same_rows(
        providers.provider_referral_rank(spark, tables), expected_referral_ranks(tables)
    )


def test_referral_rank_with_bundled_edges(spark, odd_tables):
    ranks_df = referral_rank(
        ClaimsDataset.from_parquet(spark, odd_tables).carrier, most_listed=1
    )
    assert_same_rows(ranks_df, expected_referral_ranks(odd_tables))


def test_provider_network_components(spark, tables):
    edges = [
        (a, b)
        for a, b, *_ in run_sql(tables, load_duckdb_sql("provider_shared_patients"))
    ]
    self_loops = [
        (npi, npi) for _, npi in run_sql(tables, load_duckdb_sql("dim_providers"))
    ]
    network_by_npi = brute_force.components(edges + self_loops)
    sizes = Counter(network_by_npi.values())
    expected = [
        (npi, network_id, sizes[network_id])
        for npi, network_id in network_by_npi.items()
    ]
    assert_same_rows(providers.provider_network_components(spark, tables), expected)


def test_provider_communities_meet_both_modularity_baselines(spark, tables):
    provider_pairs = run_sql(tables, load_duckdb_sql("provider_shared_patients"))
    edge_weights = {(a, b): patient_count for a, b, patient_count, _ in provider_pairs}
    neighbours = defaultdict(list)
    for a, b, patient_count, jaccard in provider_pairs:
        neighbours[a].append((-jaccard, b, patient_count))
        neighbours[b].append((-jaccard, a, patient_count))
    network_by_npi = brute_force.components(edge_weights)
    nearest_neighbour_components = brute_force.components(
        (npi, min(edges)[1]) for npi, edges in neighbours.items()
    )

    actual = to_tuples(providers.provider_communities(spark, tables))
    weighted_degrees = [
        (npi, sum(patient_count for *_, patient_count in edges))
        for npi, edges in neighbours.items()
    ]
    assert_same_rows([row[:2] for row in actual], weighted_degrees)
    community_by_npi = {npi: community_id for npi, _, community_id in actual}
    for npi, community_id in community_by_npi.items():
        assert (
            community_by_npi[community_id] == community_id <= npi
            and network_by_npi[community_id] == network_by_npi[npi]
        )
    for baseline in (network_by_npi, nearest_neighbour_components):
        assert (
            brute_force.modularity(edge_weights, community_by_npi)
            >= brute_force.modularity(edge_weights, baseline) - 0.005
        )


def test_provider_communities_do_not_depend_on_partitioning(
    spark, sample_tables, set_conf
):
    expected = to_tuples(providers.provider_communities(spark, sample_tables))
    set_conf(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(providers.provider_communities(spark, sample_tables), expected)


def test_ring_graph_communities_do_not_depend_on_partitioning(spark, set_conf):
    edges = [
        (node, (node + 1) % 200, *((3, 0.2) if node % 5 == 4 else (5, 0.4)))
        for node in range(200)
    ]
    results = []
    for num_partitions, coalesce_enabled in (
        (1, True),
        (4, True),
        (4, False),
        (16, False),
    ):
        set_conf({"spark.sql.shuffle.partitions": str(num_partitions)})
        set_conf(
            {"spark.sql.adaptive.coalescePartitions.enabled": str(coalesce_enabled)}
        )
        edges_df = make_materialized_df(
            spark, edges, "a long, b long, weight long, similarity double"
        )
        results.append(sorted(find_communities(edges_df).collect()))
    assert all(result == results[0] for result in results)


def test_connecting_pairs_give_same_components_as_all_pairs(spark):
    rng = Random(3)
    groups = [set(rng.sample(range(90), size)) for size in [16] * 7 + [5] * 40]
    groups += [{100, 101, 102, 103, 104, 105, 106, extra} for extra in (1, 1, 2)] + [
        {1, 106}
    ]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    all_edges = {
        pair for pair, shared_count in pair_counts.items() if shared_count >= 3
    }
    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    actual = to_tuples(
        find_connecting_pairs(
            make_materialized_df(spark, memberships, "group_id long, item long"),
            3,
            tile=5,
        )
    )
    assert set(actual) < all_edges and brute_force.components(
        actual
    ) == brute_force.components(all_edges)


def test_high_degree_patients_do_not_cause_quadratic_row_growth(spark, stored_steps):
    patient_providers_df = spark.range(15_000).selectExpr(
        "string(id % 3) AS patient_id", "id div 3 AS provider_npi"
    )
    networks_df = network_components(materialize(patient_providers_df, "treated"))
    assert_same_rows(
        networks_df.groupBy("network_id", "network_size").count(), [(0, 5000, 5000)]
    )
    assert max(step_df.count() for step_df in stored_steps) <= 15_000
