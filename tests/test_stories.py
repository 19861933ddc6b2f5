"""Stories against planted events and against the editors' own filing."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import comb, hypot, log, log1p

import pytest
from pyspark.sql import functions as F

from newsloom.operators.entities import Gazetteer
from newsloom.operators.graph import connected_components
from newsloom.operators.keywords import Lexicon
from newsloom.operators.stories import _tile_links, group_stories
from newsloom.operators.trends import with_published_timestamp
from newsloom.plans import learning, text
from newsloom.sources.tables import Tables
from newsloom.workspace import store
from tests.brute_force import read_rows
from tests.builders import article, articles
from tests.comparing import assert_rows_equal, physical_plan
from tests.sessions import settings


@pytest.fixture
def tile_bytes(spark, monkeypatch):
    """Adds up the size of all tiles that tasks receive."""
    received = spark.sparkContext.accumulator(0)

    def counting(tile, *others):
        received.add(tile.nbytes)
        return _tile_links(tile, *others)

    monkeypatch.setattr("newsloom.operators.stories._tile_links", counting)
    return received


def precision_and_recall(stories, events: dict) -> tuple[float, float]:
    """Over the pairs of articles whose event is known."""
    found = dict(stories.select("id", "story_id").collect())

    def pairs(groups) -> int:
        return sum(comb(size, 2) for size in Counter(groups).values())

    right = pairs((found[number], event) for number, event in events.items())
    return right / pairs(map(found.get, events)), right / pairs(events.values())


def read_labeled_events(data_dir: str) -> dict:
    labels = read_rows(data_dir, "story_labels")
    return {
        row["article_id"]: row["editor_story"] for row in labels if row["editor_story"]
    }


def run_group_stories(
    spark, rows: list[dict], names: list[str], nouns: list[str], **options
):
    gazetteer = Gazetteer(
        spark.createDataFrame([(n, "ORG") for n in names], ["entity", "label"])
    )
    lexicon = Lexicon(
        spark.createDataFrame([(noun, "NOUN") for noun in nouns], ["word", "pos"])
    )
    return group_stories(
        with_published_timestamp(articles(spark, *rows)), gazetteer, lexicon, **options
    )


def brute_force_stories(reports: list[tuple[datetime, set[str]]]) -> list[int]:
    """The link rule in plain Python, for reports in order of time."""
    uses = Counter(noun for _, nouns in reports for noun in nouns)
    crowds = Counter(time.date() for time, _ in reports)
    weight = {noun: log1p(len(reports) / count) for noun, count in uses.items()}
    norms = [hypot(*map(weight.get, nouns)) for _, nouns in reports]
    stories = list(range(len(reports)))
    for node, (time, nouns) in enumerate(reports):
        close = {}
        for other, (earlier, theirs) in enumerate(reports[:node]):
            cosine = (
                sum(weight[noun] ** 2 for noun in nouns & theirs)
                / norms[node]
                / norms[other]
            )
            surprise = sum(
                log1p(len(reports) / uses[noun] / 100) for noun in nouns & theirs
            )
            telling = surprise >= log(crowds[time.date()] / 10) or cosine >= 0.8
            if time - earlier <= timedelta(days=4) and cosine >= 0.17 and telling:
                close[other] = round(cosine, 9)
        least = min(max(close.values(), default=0), 0.2)
        joined = {node, *(stories[other] for other in close if close[other] >= least)}
        stories = [min(joined) if story in joined else story for story in stories]
    return stories


def test_reworded_reports_are_grouped_and_other_news_of_the_day_is_not(spark):
    # Made up: five sites tell each of ten events in their own words, among 100 lone articles.
    source = random.Random(0)
    nouns = [f"noun{n}" for n in range(600)]
    names = [f"Name{n}" for n in range(300)]
    rows, events = [], {}
    for event in range(110):
        facts = source.sample(nouns, 20)
        actors = source.sample(names, 3)
        for site in range(5 if event < 10 else 1):
            told = (
                source.sample(facts, 12)
                + source.sample(actors, 2)
                + source.sample(nouns, 12)
            )
            summary = " ".join(source.sample(told, len(told)))
            place = {
                "news_site": f"site{site}",
                "published_at": f"2024-05-0{1 + site % 3}",
            }
            events[len(rows)] = event
            rows.append(article(len(rows), summary=summary, **place))
    assert (
        min(precision_and_recall(run_group_stories(spark, rows, names, nouns), events))
        >= 0.8
    )


def test_alike_reports_meet_however_many_others_use_their_terms(spark):
    # Made up: between two reports, five other articles use each one of their nouns.
    facts = [f"fact{n}" for n in range(33)]
    fillers = [f"noun{n}" for n in range(1650)]
    texts = [
        facts[:30],
        *([facts[n % 33], *fillers[n::165]] for n in range(165)),
        facts,
    ]
    rows = [
        article(number, summary=" ".join(words)) for number, words in enumerate(texts)
    ]
    grouped = run_group_stories(spark, rows, ["Acme"], facts + fillers).filter(
        "story_articles > 1"
    )
    assert_rows_equal(grouped.select("id", "story_id"), [(0, 0), (166, 0)])


def test_reworded_reports_meet_however_many_others_use_their_terms(spark):
    # Made up: two reports share ten nouns, and three articles between them use each of those.
    facts = [f"detail{n}" for n in range(10)]
    fillers = [f"noun{n}" for n in range(534)]
    between = (facts[n // 3 : n // 3 + 1] + fillers[n:500:50] for n in range(50))
    texts = [facts + fillers[500:517], *between, facts + fillers[517:]]
    rows = [
        article(n, summary=" ".join(words), published_at=f"2024-05-0{1 + (n == 51)}")
        for n, words in enumerate(texts)
    ]
    grouped = run_group_stories(spark, rows, ["Acme"], facts + fillers).filter(
        "story_articles > 1"
    )
    assert_rows_equal(grouped.select("id", "story_id"), [(0, 0), (51, 0)])


@pytest.mark.parametrize("options", [{}, {"block_articles": 16}])
def test_stories_equal_those_from_all_pairs(spark, options):
    source = random.Random(1)
    nouns = [f"noun{n}" for n in range(500)]
    hours = sorted(6 * source.randrange(100) for _ in range(500))
    times = [datetime(2024, 3, 1) + timedelta(hours=hour) for hour in hours]
    reports = [(time, set(source.sample(nouns, 10))) for time in times]
    rows = [
        article(n, summary=" ".join(sorted(told)), published_at=f"{time.isoformat()}Z")
        for n, (time, told) in enumerate(reports)
    ]
    expected = brute_force_stories(reports)
    assert 50 < len(set(expected)) < 450
    found = run_group_stories(spark, rows, ["Acme"], nouns, **options)
    assert_rows_equal(found.select("id", "story_id"), list(enumerate(expected)))


def test_a_busy_day_does_not_multiply_what_is_shuffled_per_article(spark, tile_bytes):
    # Made up: on one day, each of 5,000 events is told twice in the same three nouns.
    nouns = [f"noun{n}" for n in range(15_000)]
    rows = [article(n, summary=" ".join(nouns[n // 2 :: 5000])) for n in range(10_000)]
    found = run_group_stories(spark, rows, ["Acme"], nouns)
    assert_rows_equal(
        found.select("id", "story_id"), [(n, n - n % 2) for n in range(10_000)]
    )
    assert 0 < tile_bytes.value < 200 * len(rows)


def test_terms_reach_their_tiles_by_one_table_and_one_shuffle(spark, monkeypatch):
    computed = []

    def recording(compute):
        def record(frame):
            computed.append(frame)
            return compute(frame)

        return record

    for compute in (store, connected_components):
        monkeypatch.setattr(
            f"newsloom.operators.stories.{compute.__name__}", recording(compute)
        )
    found = run_group_stories(spark, [article(1), article(2)], ["Acme"], ["rocket"])
    assert_rows_equal(found.select("id", "story_id"), [(1, 1), (2, 1)])
    plans = "".join(map(physical_plan, computed))
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plans)) == [
        "node",
        "period",
    ]
    assert sum("terms" in frame.columns for frame in computed) == 1


@pytest.mark.parametrize("limits", [{}, {"spark.newsloom.broadcastEntries": 0}])
def test_rows_of_one_id_and_time_are_compared_as_one_article(spark, limits):
    # Made up: article 2 equals one row of article 1, but is too small a part of both together.
    nouns = [f"noun{n}" for n in range(100)]
    texts = [(1, nouns[:1]), (1, nouns[1:]), (2, nouns[:1]), (3, nouns[1:])]
    rows = [article(number, summary=" ".join(words)) for number, words in texts]
    with settings(spark, limits):
        found = run_group_stories(spark, rows, ["Acme"], nouns, block_articles=2)
        assert_rows_equal(
            found.select("id", "story_id"), [(1, 1), (1, 1), (2, 2), (3, 1)]
        )


def test_a_vocabulary_too_long_to_broadcast_gives_the_same_stories(spark, odd_dir):
    expected = map(
        tuple, learning.group_articles_into_stories(spark, odd_dir).collect()
    )
    with settings(spark, {"spark.newsloom.broadcastEntries": 0}):
        assert_rows_equal(
            learning.group_articles_into_stories(spark, odd_dir), expected
        )


def test_stories_agree_with_the_editors(spark, large_dir):
    stories = learning.group_articles_into_stories(spark, large_dir)
    precision, recall = precision_and_recall(stories, read_labeled_events(large_dir))
    assert precision >= 0.8 and recall >= 0.45


def test_stories_stay_apart_when_days_are_a_hundred_times_as_busy(spark, large_dir):
    tables = Tables(spark, large_dir)
    ten_years_in_37_days = (
        "published - make_dt_interval(unix_date(date(published)) DIV 37 * 37)"
    )
    crowded = with_published_timestamp(tables.for_text_work()).withColumn(
        "published", F.expr(ten_years_in_37_days)
    )
    stories = group_stories(crowded, tables.gazetteer(), tables.lexicon())
    precision, recall = precision_and_recall(stories, read_labeled_events(large_dir))
    assert precision >= 0.7 and recall >= 0.2


def test_the_trend_counts_each_story_once(spark, odd_dir):
    category = dict(text.classify_articles(spark, odd_dir).drop("score").collect())
    members = defaultdict(list)
    for row in learning.group_articles_into_stories(spark, odd_dir).collect():
        members[row.story_id].append(row)
    cells = defaultdict(list)
    for story_id, rows in members.items():
        assert (story_id, len(rows)) == (
            min(row.id for row in rows),
            rows[0].story_articles,
        )
        if start := rows[0].story_start:
            cell = start.date().replace(day=1), category[story_id]
            cells[cell].append((1, rows[0].story_sites > 1, len(rows)))
    expected = [
        (*cell, *map(sum, zip(*own, strict=True))) for cell, own in cells.items()
    ]
    assert_rows_equal(learning.story_trend_by_month(spark, odd_dir), expected)


def test_the_trend_sends_few_bytes_per_article_to_the_tiles(
    spark, generated_dir, tile_bytes
):
    trend = learning.story_trend_by_month(spark, generated_dir)
    assert (
        0 < tile_bytes.value < 500 * trend.selectExpr("sum(article_count)").first()[0]
    )
