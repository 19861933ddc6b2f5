"""Main-text extraction from web pages by wrapper induction.

Each host's pages are partitioned into groups of bounded size ("panels"), and a wrapper is induced
from all pages in a panel. This aligns every page and distributes even the largest host across the
cluster. Large hosts are partitioned by layout, so similar pages are grouped together even when
they make up a small fraction of the host.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import join_stored, iter_rows
from newsloom.llm.html_tree import Node, parse
from newsloom.llm.wrappers import MIN_PAGES_FOR_CONSTANT_BLOCK, extract_article_texts
from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

PANEL_PAGES = 48

# A page occupies one panel slot, plus one more for each multiple of this size.
_BYTES_PER_SLOT = 1 << 18

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, panel_pages: int = PANEL_PAGES) -> DataFrame:
    """Map ``page_id``, ``url`` and ``html`` to ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` holds the article's blocks in document order, with whitespace collapsed, separated by
    blank lines. The site template is removed, as is variable content that lies outside the
    article's slot, contains only links, or is marked up as a menu, header, footer, sidebar,
    notice, advert, form or comments.

    Each input row produces one output row, including duplicates, and pages are never truncated.
    Null or empty HTML produces empty text. Pages without a URL are treated as one host.
    """
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.expr("binary(coalesce(html, '')) AS html"),
        F.xxhash64(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))).alias("host"),
    ).withColumn(
        "paths", F.arrow_udf(_compute_layout_signatures, "array<long>")("html")
    )
    keyed_pages = keyed_pages.withColumn("layout", F.xxhash64("paths"))
    bucket_key = "if(is_rare, layout, xxhash64(page_id, url, html))"
    panel_key = (
        f"xxhash64(host, pool, pmod({bucket_key}, coalesce(panels, 1))) AS panel"
    )
    return (
        join_stored(
            keyed_pages,
            _assign_layout_pools(keyed_pages, panel_pages),
            ["host", "layout"],
            "left",
        )
        .selectExpr(panel_key, "page_id", "url", "html")
        .repartition("panel")
        .sortWithinPartitions("panel", "page_id", "url", F.xxhash64("html"))
        .mapInArrow(
            partial(_extract_panel_texts, panel_pages),
            "page_id long, url string, text string",
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _assign_layout_pools(keyed_pages: DataFrame, panel_pages: int) -> MaterializedTable:
    """Assign each layout of a large host to a ``pool`` and compute the pool's number of ``panels``.

    A layout with too few pages to infer its own template is flagged ``is_rare``. All of its pages
    go to a single panel of the most frequent layout that shares its least frequent path.
    """
    num_slots = F.sum(F.floor(F.length("html") / _BYTES_PER_SLOT) + 1).alias("places")
    is_rare = F.expr(f"count(*) < {MIN_PAGES_FOR_CONSTANT_BLOCK} AS is_rare")
    layout_stats = store(
        keyed_pages.groupBy("host", "layout", "paths").agg(num_slots, is_rare)
    )
    join = partial(lookup, size_bound=layout_stats.size)
    hosts = layout_stats.frame.groupBy("host").agg(F.expr("sum(places) AS total"))
    layouts = join(
        layout_stats.frame, hosts.filter(F.col("total") > panel_pages), ["host"], "semi"
    )
    layout_paths = layouts.selectExpr(
        "host", "layout", "places", "is_rare", "explode(paths) AS path"
    )
    path_pools = (
        layout_paths.filter("NOT is_rare")
        .groupBy("host", "path")
        .agg(
            F.expr("sum(places) AS total"),
            F.expr("max(struct(places, layout)).layout AS pool"),
        )
    )
    rare_layout_pools = (
        join_stored(
            layout_paths.filter("is_rare"),
            store(path_pools, layout_stats.size),
            ["host", "path"],
        )
        .groupBy("host", "layout")
        .agg(F.expr("min(struct(total, pool)).pool AS pool"))
    )
    layout_pools = store(
        join(layouts, rare_layout_pools, ["host", "layout"], "left").selectExpr(
            "host", "layout", "places", "is_rare", "if(is_rare, pool, layout) AS pool"
        ),
        layout_stats.size,
    ).frame
    num_panels = F.ceil(F.sum("places") / panel_pages).alias("panels")
    pool_sizes = layout_pools.groupBy("host", "pool").agg(num_panels)
    return store(
        join(layout_pools, pool_sizes, ["host", "pool"]).drop("places"),
        layout_stats.size,
    )


def _compute_layout_signatures(sources: pa.Array) -> pa.Array:
    """Return each page's distinct element path hashes, ignoring text, order and repetition."""
    pages = (parse(html.as_py().decode(errors="replace")) for html in sources)
    return pa.array(
        [sorted(set(_iter_path_hashes(page))) for page in pages], pa.list_(pa.int64())
    )


def _iter_path_hashes(node: Node, parent_hash: bytes = b"") -> Iterator[int]:
    path_hash = blake2b(
        parent_hash + f"{node.tag} {node.name}".encode(), digest_size=8
    ).digest()
    yield int.from_bytes(path_hash, signed=True)
    for child in node.children:
        yield from _iter_path_hashes(child, path_hash)


def _extract_panel_texts(
    panel_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, panel_rows in groupby(iter_rows(batches), itemgetter(0)):
        # Only a heavily duplicated row can push a panel this far past its target size.
        for pages in batched(panel_rows, 4 * panel_pages):
            _, page_ids, urls, sources = zip(*pages)
            texts = extract_article_texts(
                [parse(html.decode(errors="replace")) for html in sources]
            )
            yield pa.record_batch([page_ids, urls, texts], schema=_RESULT_SCHEMA)
