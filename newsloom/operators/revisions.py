"""Article revisions across extracts: resolve the current row and track changes.

The current row for an id has the latest ``updated_at``; invalid timestamps sort
earliest. Ties go to the highest ``delivery_no``. Stored articles have a null
``delivery_no``, so any delivery wins a tie against them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import evaluate_once
from newsloom.functions.times import PUBLISHED, UPDATED
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import first_per_key, last_per_key
from newsloom.schemas import ARTICLE_FIELDS
from newsloom.workspace import store

# Inside a struct, null compares as the lowest value.
RECENCY = f"named_struct('updated', {UPDATED}, 'delivery_no', delivery_no)"

CONTENT = ("title", "summary", "news_site", "authors")


def to_delivery_schema(articles: DataFrame) -> DataFrame:
    """Project stored articles onto the delivery schema, with a null ``delivery_no``."""
    return articles.selectExpr(*ARTICLE_FIELDS, "bigint(NULL) AS delivery_no")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate each load by id, keeping the earliest delivery."""
    return first_per_key(feed, ["load_no", "id"], "delivery_no")


def get_superseding_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the feed rows to upsert: new ids and newer revisions of ``stored`` rows.

    Only three narrow columns of ``stored`` are read. If the feed is small, they
    are filtered by its ids before any shuffle.
    """
    latest = store(last_per_key(feed, ["id"], RECENCY))
    stored_keys = stored.select("id", "updated_at", "delivery_no")
    existing = lookup(
        stored_keys, latest.frame.select("id"), ["id"], "semi", latest.size
    )
    return (
        latest.frame.join(
            existing.selectExpr("id", f"{RECENCY} AS rival"), "id", "left"
        )
        .filter(f"rival IS NULL OR {RECENCY} > rival")
        .select(*feed.columns)
    )


def deltas_to_changes(
    stored: DataFrame, deltas: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Convert signed ``deltas`` of a stored count into 'insert', 'update' and 'delete' rows."""
    return (
        deltas.filter(f"{count_col} != 0")
        .withColumnRenamed(count_col, "delta")
        .join(stored, keys, "left")
        .selectExpr(
            *keys,
            f"coalesce({count_col}, 0) AS old_count",
            "old_count + delta AS new_count",
            """CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete'
                    ELSE 'update' END AS merge_action""",
        )
    )


def versions(articles: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each article's ``CONTENT``, with validity intervals.

    A row starts a new version if its content differs from the previous row's,
    ordered by ``updated_at``. Articles absent from the feed have a single
    version and skip change detection.
    """
    columns = ("id", "delivery_no", *CONTENT, f"{evaluate_once(UPDATED)} AS valid_from")
    stored = (
        to_delivery_schema(articles)
        .selectExpr(*columns)
        .filter("valid_from IS NOT NULL")
    )
    delivered = feed.selectExpr(*columns).filter("valid_from IS NOT NULL")
    feed_ids = store(feed.select("id").distinct())
    unchanged = lookup(
        stored, feed_ids.frame, ["id"], "anti", feed_ids.size
    ).selectExpr("* EXCEPT (delivery_no)", "1L AS version_no")
    revised = lookup(stored, feed_ids.frame, ["id"], "semi", feed_ids.size).unionByName(
        delivered
    )
    history = _build_versions(
        last_per_key(revised, ["id", "valid_from"], "delivery_no")
    )
    return history.unionByName(unchanged, allowMissingColumns=True)


def _build_versions(revisions: DataFrame) -> DataFrame:
    """Detect versions per day, then merge the days, so no task sorts all rows of a skewed id."""
    starts = store(_daily_version_starts(revisions))
    return (
        lookup(
            starts.frame,
            _day_boundaries(starts.frame),
            ["id", "day"],
            size_bound=starts.size,
        )
        .filter("place > continued")
        .selectExpr(
            "id",
            "versions_before + place - continued AS version_no",
            "valid_from",
            "coalesce(next_start, later_start) AS valid_to",
            *CONTENT,
        )
    )


def _daily_version_starts(revisions: DataFrame) -> DataFrame:
    """Return the rows that start a version within each (id, day) partition, ignoring other days."""
    day_window = "PARTITION BY id, day ORDER BY valid_from"
    full_day_window = (
        f"{day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    content_hash = f"unhex(sha2(to_json(struct({', '.join(CONTENT)})), 256))"
    return (
        revisions.selectExpr(
            "*", "date(valid_from) AS day", f"{content_hash} AS digest"
        )
        .selectExpr("*", f"digest <=> lag(digest) OVER ({day_window}) AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            "* EXCEPT (unchanged, delivery_no)",
            f"row_number() OVER ({day_window}) AS place",
            f"lead(valid_from) OVER ({day_window}) AS next_start",
            f"count(*) OVER ({full_day_window}) AS day_starts",
            f"last(digest) OVER ({full_day_window}) AS closing_digest",
        )
    )


def _day_boundaries(starts: DataFrame) -> DataFrame:
    """Per id and day, flag a carried-over version and find the version offset and next start."""
    id_window = "PARTITION BY id ORDER BY day"
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    first_start = "if(continued = 1, next_start, valid_from)"
    return (
        starts.filter("place = 1")
        .selectExpr(
            "*", f"int(digest <=> lag(closing_digest) OVER ({id_window})) AS continued"
        )
        .selectExpr(
            "id",
            "day",
            "continued",
            f"coalesce(sum(day_starts - continued) OVER ({id_window} {preceding_rows}), 0) AS versions_before",
            f"min({first_start}) OVER ({id_window} DESC {preceding_rows}) AS later_start",
        )
    )


def as_of(history: DataFrame, timestamp_expr: str) -> DataFrame:
    """Return the versions that were valid at ``timestamp_expr``, an SQL expression."""
    return history.filter(
        f"valid_from <= {timestamp_expr} AND (valid_to IS NULL OR {timestamp_expr} < valid_to)"
    )


def count_changes_per_load(
    articles: DataFrame, feed: DataFrame, late_days: int = 30
) -> DataFrame:
    """Count new, revised, stale, same-timestamp and late-arriving new ids per load."""
    deduplicated = (
        feed.selectExpr(
            "bigint(load_no)",
            "id",
            "delivery_no",
            f"named_struct('updated', {UPDATED}) AS recency",
            f"fetched_at - {PUBLISHED} > INTERVAL {late_days} DAYS AS is_late",
        )
        .groupBy("load_no", "id")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min_by(recency, delivery_no) AS recency"),
            F.expr("min_by(is_late, delivery_no) AS is_late"),
        )
    )
    stored = articles.selectExpr("id", f"named_struct('updated', {UPDATED}) AS recency")
    # Each id's window has one row per load; the stored row has a null load_no and sorts first.
    prior_loads = "PARTITION BY id ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        deduplicated.unionByName(stored, allowMissingColumns=True)
        .selectExpr("*", f"max(recency) OVER ({prior_loads}) AS known")
        .filter("load_no IS NOT NULL")
        .groupBy("load_no")
        .agg(
            F.expr("sum(copies) AS delivered_rows"),
            F.expr("count(*) AS unique_ids"),
            F.expr("count_if(known IS NULL) AS new_ids"),
            F.expr("count_if(recency > known) AS revised"),
            F.expr("count_if(recency < known) AS stale"),
            F.expr("count_if(recency = known) AS same_time"),
            F.expr("count_if(known IS NULL AND is_late) AS late_new"),
        )
    )
