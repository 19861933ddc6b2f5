"""Tests comparing the iterative graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import count, pairwise, product

import pytest

from newsloom.operators.graph import connected_components, page_rank
from newsloom.plans import reports, text
from tests import brute_force
from tests.brute_force import read_rows, parse_utc_timestamp
from tests.comparing import assert_rows_equal
from tests.sessions import LARGE_TABLE_CONF, ConcurrentQueryResults, settings


@pytest.fixture(params=["odd_dir", "generated_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, odd_dir, generated_dir) -> ConcurrentQueryResults:
    queries = (
        reports.source_influence_rank,
        reports.coauthor_groups,
        text.spread_editor_categories,
        text.textrank_keywords,
    )
    return ConcurrentQueryResults(spark, product(queries, [odd_dir, generated_dir]))


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(150), 150)))
    hub_edges = [(500, leaf) for leaf in range(400, 600)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = chain_edges + hub_edges + random_edges
    edges_df = spark.createDataFrame(edges, "node bigint, other bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roots_df = connected_components(edges_df, share_edges=100).frame
    expected_roots = {
        node: min(component)
        for node, component in brute_force.components(edges).items()
    }
    assert_rows_equal(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_coauthor_groups(results, data_dir):
    article_authors = map(brute_force.author_names, read_rows(data_dir, "articles"))
    groups = brute_force.components(article_authors)
    expected = [(name, min(group), len(group)) for name, group in groups.items()]
    assert_rows_equal(results.of(reports.coauthor_groups, data_dir), expected)


def reference_page_rank(nodes: set, links: Counter, iterations: int = 20) -> dict:
    out_weights = Counter(source for source, _ in links.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in links.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("links", [{}, {("a", "b"): 3, ("a", "c"): 1, ("c", "b"): 2}])
def test_page_rank_without_broadcasts(spark, links):
    nodes_df = spark.createDataFrame([(node,) for node in "abcd"], "node string")
    rows = [(*link, weight) for link, weight in links.items()]
    links_df = spark.createDataFrame(
        rows, "source string, target string, weight bigint"
    )
    with settings(spark, LARGE_TABLE_CONF):
        ranks_df = page_rank(nodes_df, links_df, iterations=3)
        assert_rows_equal(
            ranks_df,
            reference_page_rank(set("abcd"), Counter(links), iterations=3).items(),
        )


def test_source_influence(results, data_dir):
    matches_by_id = brute_force.matches_by_id(data_dir)
    sites = set()
    mentions_by_org_week = defaultdict(list)
    for row in read_rows(data_dir, "articles"):
        site, published = row["news_site"], parse_utc_timestamp(row["published_at"])
        if site is not None and published is not None:
            sites.add(site)
            for *_, label, entity in matches_by_id[row["id"]]:
                if label == "ORG":
                    mentions_by_org_week[entity, published.isocalendar()[:2]].append(
                        (published, row["id"], site)
                    )
    links = Counter()
    for mentions in mentions_by_org_week.values():
        *_, earliest_site = min(mentions)
        links.update(
            {(site, earliest_site) for *_, site in mentions if site != earliest_site}
        )
    assert links
    expected = reference_page_rank(sites, links)
    assert_rows_equal(
        results.of(reports.source_influence_rank, data_dir), expected.items()
    )


def test_editor_category_label_propagation(results, data_dir):
    matches_by_id = brute_force.matches_by_id(data_dir)
    entities_by_id = {
        article_id: {entity for *_, entity in matches}
        for article_id, matches in matches_by_id.items()
    }
    labels = {
        row["article_id"]: (row["editor_category"], 0)
        for row in read_rows(data_dir, "article_labels")
        if row["editor_category"] is not None and not row["holdout"]
    }
    for step in count(1):
        votes_by_entity = defaultdict(list)
        for article_id, (category, _) in labels.items():
            for entity in entities_by_id.get(article_id, ()):
                votes_by_entity[entity].append(category)
        entity_labels = {
            entity: brute_force.most_common_value(votes)
            for entity, votes in votes_by_entity.items()
        }
        new_labels = {
            article_id: (
                brute_force.most_common_value(
                    map(entity_labels.get, entities & entity_labels.keys())
                ),
                step,
            )
            for article_id, entities in entities_by_id.items()
            if article_id not in labels and entities & entity_labels.keys()
        }
        if not new_labels:
            break
        labels |= new_labels
    expected = [
        (article_id, *labels.get(article_id, (None, None)))
        for article_id in entities_by_id
    ]
    assert_rows_equal(results.of(text.spread_editor_categories, data_dir), expected)


def test_textrank(results, data_dir):
    expected = []
    for article_id, words in brute_force.keywords_by_id(data_dir).items():
        adjacency = {word: set() for word in words}
        for left, right in pairwise(words):
            if left != right:
                adjacency[left].add(right)
                adjacency[right].add(left)
        scores = dict.fromkeys(adjacency, 1.0)
        for _ in range(20):
            scores = {
                word: 0.15
                + 0.85
                * sum(
                    scores[neighbor] / len(adjacency[neighbor])
                    for neighbor in neighbors
                )
                for word, neighbors in adjacency.items()
            }
        expected += [
            (article_id, word, len(adjacency[word]), score)
            for word, score in scores.items()
        ]
    assert_rows_equal(results.of(text.textrank_keywords, data_dir), expected)
