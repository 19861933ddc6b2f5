"""Licence detection using the Dice coefficient over word bigrams, in native Spark SQL expressions.

A licence may be a single sentence, a block or the entire document. The text is therefore split
into segments at line and sentence boundaries, and five kinds of passage are compared with the
templates: each candidate (licence-like) segment, each contiguous run of candidates, each span of
a run from one template prefix to the next, multiple spans joined with the segments between them,
and the whole text if it contains a run.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.llm.frames import pack_rows, unpack_rows
from newsloom.llm.license_templates import DEFAULT_TEMPLATES, Template

MIN_DICE = 0.8

_SEGMENT_DELIMITER = r"[\n\r]|[.!?] "
_WORD = r"[\p{L}\p{N}]+"
_OPENING_BIGRAMS = 3
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the best ``license``, its ``dice`` score and all ``licenses`` found, without a shuffle.

    Each passage matches its closest template if the score is at least ``min_dice``. Ties are broken
    by longest template, then by licence name. Case, punctuation, layout and the spelling of
    "licence" are ignored. Each row is scanned independently over its full text. Rows with no
    match, or with null or empty text, get null, 0 and an empty array.
    """
    template_rows = _compute_template_bigrams(documents.sparkSession, templates)
    templates_col = F.expr(
        literal(template_rows, "array<struct<license: string, bigrams: array<string>>>")
    )
    vocabulary = sorted(
        {bigram for template in template_rows for bigram in template["bigrams"]}
    )
    prefixes = sorted(
        {" ".join(template["bigrams"][:_OPENING_BIGRAMS]) for template in template_rows}
    )
    # Minimum fraction of a passage's bigrams that must match to reach the threshold.
    min_overlap = min_dice / (2 - min_dice) - _EPSILON
    max_template_words = max(
        (template["words"] for template in template_rows), default=0
    )
    max_words = max_template_words / max(min_overlap, _EPSILON)

    segments = F.transform(
        F.split(_normalise_text(F.col("text")), _SEGMENT_DELIMITER), _words
    )
    find_closest = partial(_find_closest_template, templates_col, min_overlap)
    passage_matches = F.transform(
        F.transform(_passage_words(), _bigrams), lambda bigrams: find_closest(bigrams)
    )
    matches = _rank_matches(
        F.concat(passage_matches, _match_joined_passages(find_closest, max_words)),
        min_dice,
    )
    scanned_df = (
        pack_rows(
            documents,
            _evaluate_once(
                F.filter(segments, lambda words: F.size(words) > 0), "segments"
            ),
        )
        .select(
            "*",
            _evaluate_once(
                _flag_candidate_segments(vocabulary, min(min_overlap, 0.5)), "likely"
            ),
        )
        .select("*", _evaluate_once(_candidate_spans(prefixes), "stretches"))
        .select("row", _evaluate_once(matches, "matches"))
        .selectExpr(
            "row",
            "get(matches, 0).license AS license",
            "coalesce(get(matches, 0).dice, 0) AS dice",
            "array_sort(array_distinct(matches.license)) AS licenses",
        )
    )
    return unpack_rows(scanned_df, "license", "dice", "licenses")


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute template bigrams using the same normalisation expressions as for documents."""
    rows = [template._asdict() for template in templates]
    templates_sql = literal(rows, "array<struct<license: string, text: string>>")
    words = _words(_normalise_text(F.col("text")))
    bigrams_df = spark.sql(f"SELECT inline({templates_sql})").select(
        "license", _bigrams(words).alias("bigrams"), F.size(words).alias("words")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _normalise_text(text: Column) -> Column:
    return F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("licenc"), F.lit("licens")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    first = F.slice(words, 1, count)
    second = F.slice(words, 2, count)
    return F.array_distinct(
        F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def _flag_candidate_segments(vocabulary: list[str], min_overlap: float) -> Column:
    """Flag segments with at least ``min_overlap`` of their bigrams in ``vocabulary`` (null if no bigrams)."""

    def is_candidate(bigrams: Column) -> Column:
        known_count = F.size(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))
        return F.try_divide(known_count, F.size(bigrams)) >= min_overlap

    return F.transform(F.transform("segments", _bigrams), is_candidate)


def _candidate_spans(prefixes: list[str]) -> Column:
    """Return the spans of candidate runs, split at segments that start with a template prefix."""

    def has_template_prefix(words: Column) -> Column:
        return F.array_join(
            _bigrams(F.slice(words, 1, _OPENING_BIGRAMS + 1)), " "
        ).isin(prefixes)

    spans = F.filter(
        _runs(has_template_prefix), lambda span: _has_segment(span, likely=True)
    )
    return F.when(F.array_contains("likely", True), spans).otherwise(F.array())


def _passage_words() -> Column:
    """Return the words of each non-joined passage. Single-word segments do not break a run."""
    passages = F.concat(
        F.expr("filter(segments, (words, i) -> likely[i])"),
        F.transform(
            F.array_union(_runs(lambda words: F.lit(False)), "stretches"),
            _words_in_span,
        ),
        F.array(F.flatten("segments")),
    )
    with_bigrams = F.filter(passages, lambda words: F.size(words) > 1)
    return F.when(F.array_contains("likely", True), with_bigrams).otherwise(F.array())


def _runs(is_run_start: Callable[[Column], Column]) -> Column:
    """Return the spans of candidate runs, split before each segment matching ``is_run_start``."""
    candidate_flags = F.col("likely")

    def get_boundary(words: Column, index: Column) -> Column:
        split_around = F.struct(index.alias("end"), (index + 1).alias("start"))
        split_before = F.struct(index.alias("end"), index.alias("start"))
        return F.when(~candidate_flags[index], split_around).when(
            is_run_start(words), split_before
        )

    boundaries = F.array_compact(F.transform("segments", get_boundary))
    starts = F.array_prepend(boundaries["start"], 0)
    ends = F.array_append(boundaries["end"], F.size(candidate_flags))
    return F.zip_with(starts, ends, _span)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _words_in_span(span: Column) -> Column:
    return F.flatten(F.slice("segments", span.start + 1, span.end - span.start))


def _has_segment(span: Column, likely: bool) -> Column:
    return F.array_contains(
        F.slice("likely", span.start + 1, span.end - span.start), likely
    )


def _match_joined_passages(
    find_closest: Callable[[Column], Column], max_words: float
) -> Column:
    """Find the closest template for each passage that joins spans across non-candidate segments.

    A match is kept only if it scores higher than the best match of every span it contains.
    Otherwise two nearby licences could be misidentified as a third that shares wording with both.
    """
    candidate_spans = F.col("stretches")

    def match_spans(spans: Column) -> Column:
        span_bigrams = F.transform(F.transform(spans, _words_in_span), _bigrams)
        return F.zip_with(
            spans,
            span_bigrams,
            lambda span, grams: span.withField("match", find_closest(grams)),
        )

    def match_joined_spans(nearby_spans: Column) -> Column:
        def outscores_subspans(span: Column) -> Column:
            subspans = F.filter(
                nearby_spans,
                lambda part: (part.end <= span.end) & part.match.isNotNull(),
            )
            return F.forall(
                subspans, lambda part: span.match.distance < part.match.distance
            )

        spans = F.transform(
            nearby_spans, lambda last: _span(nearby_spans[0].start, last.end)
        )
        gapped_spans = F.filter(spans, lambda span: _has_segment(span, likely=False))
        eligible_spans = F.filter(
            gapped_spans, lambda span: F.size(_words_in_span(span)) <= max_words
        )
        return F.filter(match_spans(eligible_spans), outscores_subspans)["match"]

    def match_from_each_span(scored_spans: Column) -> Column:
        # Every segment has at least one word, so the lookahead can stop at max_words segments.
        def get_nearby_spans(first: Column, index: Column) -> Column:
            count = F.least(F.size(scored_spans), F.lit(max_words)).cast("int")
            following = F.slice(scored_spans, index + 1, count)
            return F.filter(following, lambda last: last.end - first.start <= max_words)

        return F.flatten(
            F.transform(F.transform(scored_spans, get_nearby_spans), match_joined_spans)
        )

    matches = F.flatten(
        F.transform(F.array(match_spans(candidate_spans)), match_from_each_span)
    )
    return F.when(F.size(candidate_spans) > 1, matches).otherwise(F.array())


def _find_closest_template(
    templates: Column, min_overlap: float, bigrams: Column
) -> Column:
    """Return the closest template of comparable size to the passage, or null if there is none."""

    def has_comparable_size(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template.bigrams)
        return F.least(*sizes) >= min_overlap * F.greatest(*sizes)

    def score_template(template: Column) -> Column:
        shared_count = F.size(F.array_intersect(bigrams, template.bigrams))
        dice = 2 * shared_count / (F.size(bigrams) + F.size(template.bigrams))
        return F.struct(
            (-dice).alias("distance"),
            (-F.size(template.bigrams)).alias("brevity"),
            template.license.alias("license"),
        )

    return F.array_min(
        F.transform(F.filter(templates, has_comparable_size), score_template)
    )


def _rank_matches(matches: Column, min_dice: float) -> Column:
    """Return the matches that reach ``min_dice``, best first, with a ``dice`` field added."""
    ranked = F.sort_array(
        F.filter(matches, lambda match: -match.distance >= min_dice - _EPSILON)
    )
    return F.transform(ranked, lambda match: match.withField("dice", -match.distance))


def _evaluate_once(value: Column, name: str) -> Column:
    """Wrap ``value`` in a generator so Spark cannot inline it into each expression that uses it."""
    return F.explode(F.array(value)).alias(name)
