"""Story clustering: group articles, usually from different sites, that cover the same event.

Each article is an IDF-weighted vector of the entities and keywords in its title and summary.
Two articles are linked if they were published within a few days, their cosine similarity is
high enough, and their shared terms are too rare to be chance given that day's article volume.
A story is a connected component of the resulting graph.

Time is bucketed into periods. A tile holds the articles of one period and the previous one, with
integer-encoded terms, and finds candidate pairs with an inverted index. It prunes only pairs whose
shared terms are too common to reach the thresholds, so no edge is missed. Periods too large for
one task are hash-partitioned into blocks, with one tile per pair of blocks. Long-running stories
are connected transitively.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.times import month_start
from newsloom.operators.entities import Gazetteer
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup
from newsloom.operators.keywords import Lexicon
from newsloom.operators.ordering import number_rows
from newsloom.operators.word_lists import collect_if_short
from newsloom.workspace import MaterializedTable, store

# Linking an article to its most similar predecessor requires MIN_COSINE. Further edges can merge
# two stories, so they require BRIDGING_COSINE. At CERTAIN_COSINE, even common terms are enough.
MIN_COSINE = 0.17
BRIDGING_COSINE = 0.2
CERTAIN_COSINE = 0.8

MAX_GAP_DAYS = 4

# A named entity identifies an event better than an equally rare keyword does.
_NAME_WEIGHT = 1.5

# Any of an article's terms could be the shared one, and terms on the same topic co-occur.
# A chance match is therefore assumed to be this many times as likely as the term's occurrence.
_CHANCES_PER_TERM = 100

# On days with at most this many articles, only the cosine thresholds apply.
_QUIET_DAY = 10

# Each pair of periods is partitioned into blocks of at most about this many articles to bound
# task memory. Each additional block replicates all of their articles once more.
_BLOCK_ARTICLES = 131_072

# Allows for floating-point error in the cumulative sums used to prune common terms.
_ROUNDING_TOLERANCE = 1e-4

_IS_LINKABLE = "id IS NOT NULL AND size(terms) > 0"


def group_stories(
    articles: DataFrame,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    block_articles: int = _BLOCK_ARTICLES,
) -> DataFrame:
    """Assign each article a ``story_id`` (the story's lowest id) and story-level statistics.

    An article with no publication time or no terms forms its own story.
    """
    article_terms = _extract_terms(
        articles.filter("published IS NOT NULL"), gazetteer, lexicon
    )
    roots = connected_components(
        _build_edges(article_terms, block_articles)
    ).frame.toDF("id", "root")
    members = articles.join(roots, "id", "left").selectExpr(
        "id", "coalesce(root, id) AS story_id", "news_site", "published"
    )
    story_stats = (
        members.groupBy("story_id")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count(DISTINCT news_site) AS sites"),
            F.expr("min(published) AS earliest"),
        )
        .filter("articles > 1")
    )
    return lookup(members, story_stats, ["story_id"], "left").selectExpr(
        "id",
        "story_id",
        "coalesce(articles, 1) AS story_articles",
        "coalesce(sites, int(news_site IS NOT NULL)) AS story_sites",
        "coalesce(earliest, published) AS story_start",
    )


def story_trend(stories: DataFrame, classified_articles: DataFrame) -> DataFrame:
    """Count stories and their articles by start month and the lowest-id article's category."""
    root_articles = stories.filter("id = story_id AND story_start IS NOT NULL")
    return (
        root_articles.join(classified_articles.select("id", "category"), "id")
        .groupBy(F.expr(f"{month_start('story_start')} AS month"), "category")
        .agg(
            F.expr("count(*) AS story_count"),
            F.expr("count_if(story_sites > 1) AS shared_stories"),
            F.expr("sum(story_articles) AS article_count"),
        )
    )


@dataclass(frozen=True)
class _TermEncoding:
    """Integer encoding of a term: ``frequency * slots + 2 * term_number + is_name``.

    Rarer terms get lower codes, and weights need not be shuffled with the articles.
    """

    articles: int
    slots: int

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's IDF weight and the surprisal of sharing it with another article."""
        inverse_freq = self.articles / (codes // self.slots)
        boost = np.where(codes % 2, _NAME_WEIGHT, 1)
        return boost * np.log1p(inverse_freq), np.log1p(
            inverse_freq / _CHANCES_PER_TERM
        )


def _extract_terms(
    articles: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon
) -> MaterializedTable:
    """Materialize each article's ``day`` and its distinct entities and keywords as ``terms``."""
    texts = articles.selectExpr(
        "id", "published", "concat_ws(' ', title, summary) AS summary"
    )
    tagged = gazetteer.with_spans(lexicon.with_keywords(texts))
    entities = "transform(mentions.entity, term -> struct(term, 1 AS is_name))"
    keywords = "transform(keywords, term -> struct(term, 0 AS is_name))"
    terms = f"array_union({entities}, {keywords}) AS terms"
    return store(
        tagged.selectExpr("id", "published", "unix_date(date(published)) AS day", terms)
    )


def _build_term_vectors(
    article_terms: MaterializedTable,
) -> tuple[DataFrame, _TermEncoding]:
    """Return the linkable articles with encoded ``terms``, rarest first, and the encoding."""
    counts = article_terms.frame.selectExpr("inline(terms)").groupBy("term").count()
    vocabulary = number_rows(counts, ["term"], "number")
    encoding = _TermEncoding(article_terms.rows, slots=2 * (vocabulary.rows + 1))
    codes = vocabulary.frame.selectExpr(
        "term", f"count * {encoding.slots} + 2 * number AS code"
    )
    encoded = _encode_terms(article_terms.frame.filter(_IS_LINKABLE), codes)
    return encoded.withColumn("terms", F.sort_array("terms")), encoding


def _encode_terms(article_terms: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``terms`` with their codes. Only a large vocabulary needs a join and a shuffle."""
    entries = collect_if_short(codes)
    if entries is None:
        exploded = lookup(
            article_terms.selectExpr("* EXCEPT (terms)", "inline(terms)"),
            codes,
            ["term"],
        )
        terms_agg = F.expr("collect_list(code + is_name) AS terms")
        return exploded.groupBy("id", "published", "day").agg(terms_agg)
    broadcast_codes = article_terms.sparkSession.sparkContext.broadcast(entries)

    @F.arrow_udf("array<long>")
    def encode(terms: pa.Array) -> pa.Array:
        term, is_name = terms.flatten().flatten()
        term_codes = broadcast_codes.value["code"].take(
            pc.index_in(term, broadcast_codes.value["term"])
        )
        return pa.ListArray.from_arrays(
            terms.offsets, pc.add(term_codes.combine_chunks(), is_name)
        )

    return article_terms.withColumn("terms", encode("terms"))


def _build_edges(article_terms: MaterializedTable, block_articles: int) -> DataFrame:
    """Build enough edges from ``node`` to an earlier ``other`` to connect each story."""
    vectors, encoding = _build_term_vectors(article_terms)
    id_type = dict(vectors.dtypes)["id"]

    def find_edges(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, encoding)

    return (
        _assign_tiles(vectors, _plan_daily_blocks(article_terms.frame, block_articles))
        .groupBy("period", "later_block", "earlier_block")
        .applyInArrow(find_edges, f"node {id_type}, other {id_type}, cosine double")
        .selectExpr("*", "max(cosine) OVER (PARTITION BY node) AS best")
        .filter(f"cosine = best OR cosine >= {BRIDGING_COSINE}")
    )


def _plan_daily_blocks(article_terms: DataFrame, block_articles: int) -> DataFrame:
    """Map each ``day`` to its own ``period`` and the next one.

    ``crowd`` is the day's article count and ``blocks`` is the period's block count.
    """
    blocks = (
        f"ceil(sum(linkable) OVER (PARTITION BY period) / {block_articles}) AS blocks"
    )
    return (
        article_terms.groupBy("day")
        .agg(
            F.expr("count(*) AS crowd"), F.expr(f"count_if({_IS_LINKABLE}) AS linkable")
        )
        .selectExpr("*", "explode(array(0, 1)) AS periods_back")
        .selectExpr("*", f"floor(day / {MAX_GAP_DAYS}) + periods_back AS period")
        .selectExpr("* EXCEPT (linkable)", blocks)
    )


def _assign_tiles(vectors: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Replicate each article to every tile in which it ``follows`` or ``precedes`` others."""

    def build_tiles_expr(later: str, earlier: str) -> str:
        tile = f"struct({later} AS later_block, {earlier} AS earlier_block)"
        return f"transform(sequence(0L, blocks - 1), partner -> {tile})"

    preceding = build_tiles_expr("partner", "block")
    following = build_tiles_expr("block", "partner")
    tiles = f"if(periods_back = 0, array_union({preceding}, {following}), {preceding})"
    return (
        lookup(vectors, block_plan, ["day"])
        .selectExpr("*", "pmod(xxhash64(id, published), blocks) AS block")
        .selectExpr("*", f"inline({tiles})")
        .selectExpr(
            "* EXCEPT (day, periods_back, blocks, block)",
            "periods_back = 0 AND later_block = block AS follows",
            "earlier_block = block AS precedes",
        )
    )


def _tile_links(tile: pa.Table, encoding: _TermEncoding) -> pa.Table:
    """Return each article's bridging edges within a tile or, if it has none, its best matches.

    Only one edge is emitted per component already connected by bridging edges, so the edge
    count grows linearly rather than quadratically with the number of duplicate articles.
    """
    tile = _merge_duplicates(
        tile.sort_by([("published", "ascending"), ("id", "ascending")])
    )
    min_surprisal = np.log(tile["crowd"].to_numpy() / _QUIET_DAY)
    index = _TermIndex(tile, encoding, min_surprisal)
    components = np.arange(len(tile))
    sources, targets, cosines = [], [], []
    for row in index.rows_with_candidates:
        candidates, cosine, surprisal = index.shared_with_earlier(row)
        is_significant = (surprisal >= min_surprisal[row]) | (cosine >= CERTAIN_COSINE)
        max_cosine = cosine[is_significant].max(initial=0)
        if max_cosine < MIN_COSINE:
            continue
        matches = np.flatnonzero(
            is_significant & (cosine >= min(max_cosine, BRIDGING_COSINE))
        )
        roots, first_indices = np.unique(
            components[candidates[matches]], return_index=True
        )
        sources += [row] * len(roots)
        targets += candidates[matches[first_indices]].tolist()
        cosines += cosine[matches[first_indices]].tolist()
        if max_cosine >= BRIDGING_COSINE:
            components[row] = roots[0]
            if len(roots) > 1:
                # A component's label is its first row index, and later rows are still singletons.
                labels = components[roots[1] : row]
                labels[np.isin(labels, roots[1:], kind="sort")] = roots[0]
    source_ids, target_ids = (
        tile["id"].take(pa.array(rows, pa.int64())) for rows in (sources, targets)
    )
    return pa.table(
        {
            "node": source_ids,
            "other": target_ids,
            "cosine": pa.array(cosines, pa.float64()),
        }
    )


def _merge_duplicates(tile: pa.Table) -> pa.Table:
    """Merge consecutive rows with the same id and timestamp, combining their terms rarest first."""
    key_changes = (
        pc.not_equal(tile[key][1:], tile[key][:-1]) for key in ("id", "published")
    )
    is_first = np.concatenate([[True], pc.or_(*key_changes).to_numpy()])
    if is_first.all():
        return tile
    term_lists = tile["terms"].combine_chunks()
    rows = is_first.cumsum()[pc.list_parent_indices(term_lists).to_numpy()] - 1
    codes = term_lists.flatten().to_numpy()
    offsets = np.searchsorted(rows, np.arange(is_first.sum() + 1))
    terms = pa.ListArray.from_arrays(offsets, codes[np.lexsort((codes, rows))])
    return tile.drop_columns("terms").filter(is_first).append_column("terms", terms)


class _TermIndex:
    """Inverted index over the terms of a tile whose rows are sorted by publication time."""

    def __init__(
        self, tile: pa.Table, encoding: _TermEncoding, min_surprisal: np.ndarray
    ):
        rows = self._read_terms(tile["terms"].combine_chunks(), encoding)
        is_probe = (
            self._can_link(rows, min_surprisal) & tile["follows"].to_numpy()[rows]
        )
        probe_rows = rows[is_probe]
        self._sought_offsets = np.searchsorted(probe_rows, np.arange(len(tile) + 1))

        # Sorting by (term, row) makes a term's postings in an article's lookback window contiguous.
        num_rows = np.int64(len(tile))
        postings = np.sort(
            (self._terms * num_rows + rows)[tile["precedes"].to_numpy()[rows]]
        )
        times = tile["published"].to_numpy()
        window_starts = np.searchsorted(
            times, times - np.timedelta64(MAX_GAP_DAYS, "D")
        )
        term_starts = self._terms[is_probe] * num_rows
        self._starts = np.searchsorted(
            postings, term_starts + window_starts[probe_rows]
        )
        self._counts = (
            np.searchsorted(postings, term_starts + probe_rows) - self._starts
        )
        self._filed_rows = postings % num_rows
        self.rows_with_candidates = np.unique(probe_rows[self._counts > 0]).tolist()

    def shared_with_earlier(
        self, row: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate rows in the lookback window, with cosine and shared-term surprisal."""
        probes = slice(self._sought_offsets[row], self._sought_offsets[row + 1])
        hits = np.sort(
            self._filed_rows[_concat_ranges(self._starts[probes], self._counts[probes])]
        )
        candidates = np.concatenate([hits[:1], hits[1:][hits[1:] != hits[:-1]]])
        lengths = self._lengths[candidates]
        positions = _concat_ranges(self._offsets[candidates], lengths)

        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        self._own_weights[self._terms[row_slice]] = self._weights[row_slice]
        weights = self._own_weights.take(self._terms[positions])
        self._own_weights[self._terms[row_slice]] = 0

        shared = np.flatnonzero(weights > 0)
        pair_ids = np.arange(len(candidates)).repeat(lengths)[shared]
        positions = positions[shared]
        cosine = np.bincount(pair_ids, weights[shared] * self._weights[positions])
        surprisal = np.bincount(pair_ids, self._surprises.take(self._terms[positions]))
        return candidates, cosine.round(9), surprisal.round(9)

    def _read_terms(self, term_lists: pa.Array, encoding: _TermEncoding) -> np.ndarray:
        """Store each article's distinct terms and normalized weights; return their row indices."""
        encoded = term_lists.flatten().dictionary_encode()
        rows = pc.list_parent_indices(term_lists).to_numpy()
        terms = encoded.indices.to_numpy()
        weights, self._surprises = encoding.decode(encoded.dictionary.to_numpy())
        norms = np.sqrt(np.bincount(rows, weights[terms] ** 2))
        is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(terms, prepend=-1) != 0)
        rows, self._terms = rows[is_first], terms[is_first]
        self._weights = weights[self._terms] / norms[rows]
        self._own_weights = np.zeros_like(weights)
        self._offsets = np.searchsorted(rows, np.arange(len(term_lists) + 1))
        self._lengths = np.diff(self._offsets)
        return rows

    def _can_link(self, rows: np.ndarray, min_surprisal: np.ndarray) -> np.ndarray:
        """Flag terms that could form an edge together with all more common terms in their article.

        This prefix filter always keeps the rarest term that two linked articles share, because
        their cosine is at most the norm of either vector restricted to the shared terms.
        """

        def compute_suffix_sums(values: np.ndarray) -> np.ndarray:
            sums = values.cumsum()
            return (
                sums[self._offsets[1:] - 1][rows] - sums + values + _ROUNDING_TOLERANCE
            )

        is_significant = (
            compute_suffix_sums(self._surprises[self._terms]) >= min_surprisal[rows]
        )
        return (
            compute_suffix_sums(self._weights**2)
            >= np.where(is_significant, MIN_COSINE, CERTAIN_COSINE) ** 2
        )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)``."""
    base_offsets = (starts + counts - counts.cumsum()).repeat(counts)
    return base_offsets + np.arange(len(base_offsets))
