"""Line deduplication with a log-template tree, using only DataFrame operations.

As in Drain (He et al., "Drain: an online log parsing approach with fixed depth tree", 2017),
each line is routed to a leaf by its token count and leading tokens. Drain then merges lines in
arrival order. This module uses token frequencies instead, so results are independent of row order
and partitioning: tokens that most texts in the leaf share at the same position are kept as
constants, and the rest become wildcards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import evaluate_once
from newsloom.llm.frames import TEXT_DIGEST, join_stored, pack_rows, unpack_rows
from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

WILDCARD = "<*>"

_LINES = r"split(text, '\n')"
_TOKENS = r"regexp_extract_all(line, r'\S+', 0)"

# Tokens containing a digit, e-mail addresses and URLs are variable fields regardless of position.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Template tree parameters and frequency thresholds.

    The first ``leading_tokens`` tokens select the leaf. At least a ``similarity`` fraction of the
    rest stays constant. A template is recurring if it appears in at least ``min_texts`` distinct
    texts. Exact duplicate texts count once and are left to document deduplication.
    Lines longer than ``paragraph_tokens`` are treated as paragraphs, too long to match by chance.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_texts: int = 5
    paragraph_tokens: int = 50


def find_recurring_templates(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring ``template`` and the number of distinct ``texts`` containing it."""
    return _count_recurring_templates(_assign_line_templates(documents, config), config)


def remove_template_lines(
    documents: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_one_copy: bool = False,
    cut_paragraphs: bool = True,
) -> DataFrame:
    """Remove lines matching a recurring template from ``text`` and add ``lines_removed``.

    Lines are split on line feeds and tokens on whitespace. All rows and all other content,
    including blank lines, are preserved: null or empty text is unchanged, and a text with every
    line removed becomes empty. Identical texts get the same result regardless of id, and repeats
    within one text do not make a line recurring. Lines that are mostly variable fields, such as
    a row of numbers, are compared without masking.

    Near duplicates make every line of an article recurring, which would remove it from the corpus.
    With ``keep_one_copy``, each template is retained in one of the texts that would lose over half
    their bytes: the one that would lose the most, with ties broken by highest digest.

    With ``cut_paragraphs``, duplicate paragraphs are also removed, as in ``remove_repeated_paragraphs``.
    """
    lines = store(
        _assign_line_templates(documents, config).withColumn(
            "template", F.xxhash64("template")
        )
    )
    recurring_df = lookup(
        lines.frame,
        _count_recurring_templates(lines.frame, config),
        ["template"],
        "semi",
        lines.size,
    )
    if keep_one_copy:
        recurring_df = _select_redundant_copies(store(recurring_df, lines.size))
    line_keys_df = recurring_df.select("digest", "line_no")
    size_bound = lines.size
    if cut_paragraphs:
        duplicates = _find_repeated_paragraphs(documents, config)
        line_keys_df = line_keys_df.union(duplicates.frame)
        size_bound = size_bound + duplicates.size
    return _remove_lines(documents, line_keys_df, size_bound)


def remove_repeated_paragraphs(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Deduplicate paragraphs across distinct texts and add ``lines_removed``.

    Paragraphs are compared token by token and kept in the longest text, with ties broken by highest
    digest. Drop near-duplicate documents first, as they will no longer be similar after this step.
    """
    duplicates = _find_repeated_paragraphs(documents, config)
    return _remove_lines(documents, duplicates.frame, duplicates.size)


def _find_repeated_paragraphs(
    documents: DataFrame, config: TemplateTreeConfig
) -> MaterializedTable:
    """Return the (``digest``, ``line_no``) key of each paragraph that is retained in another text."""
    paragraph_hash_sql = "unhex(md5(array_join(tokens, ' '))) AS paragraph"
    paragraphs = store(
        _tokenize_lines(documents)
        .filter(F.col("line_bytes") > 2 * config.paragraph_tokens)
        .filter(F.size("tokens") > config.paragraph_tokens)
        .selectExpr("digest", "text_bytes", "line_no", paragraph_hash_sql)
    )
    canonical_df = (
        paragraphs.frame.groupBy("paragraph")
        .agg(
            F.expr("max(struct(text_bytes, digest)).digest AS keeper"),
            F.expr("min(struct(text_bytes, digest)).digest AS shortest"),
        )
        .filter("keeper != shortest")
        .drop("shortest")
    )
    shared_df = join_stored(
        paragraphs.frame, store(canonical_df, paragraphs.size), ["paragraph"]
    )
    return store(
        shared_df.filter("digest != keeper").select("digest", "line_no"),
        paragraphs.size,
    )


def _remove_lines(
    documents: DataFrame, line_keys_df: DataFrame, size_bound: int
) -> DataFrame:
    removals_df = line_keys_df.groupBy("digest").agg(
        F.collect_set("line_no").alias("doomed")
    )
    packed_df = pack_rows(documents, "doc_id", f"{TEXT_DIGEST} AS digest")
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), doomed), i -> lines[i])"
    )
    cleaned_df = (
        join_stored(packed_df, store(removals_df, size_bound), ["digest"], "left")
        .selectExpr("row", "row.text", "doomed")
        .selectExpr(
            "*", f"{evaluate_once(f'if(doomed IS NULL, NULL, {_LINES})')} AS lines"
        )
        .selectExpr(
            "row",
            rf"if(doomed IS NULL, text, array_join({retained_lines_sql}, '\n')) AS text",
            "bigint(coalesce(array_size(doomed), 0)) AS lines_removed",
        )
    )
    return unpack_rows(cleaned_df, "text", "lines_removed")


def _count_recurring_templates(
    lines_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    counts_df = lines_df.groupBy("template").agg(
        F.count_distinct("digest").alias("texts")
    )
    return counts_df.filter(F.col("texts") >= config.min_texts)


def _select_redundant_copies(lines: MaterializedTable) -> DataFrame:
    """Exclude each template's canonical copy. A shared ranking keeps an article's lines in one text."""
    mostly_removed_df = (
        lines.frame.groupBy("digest", "text_bytes")
        .agg(F.expr("sum(line_bytes) AS lost_bytes"))
        .filter("2 * lost_bytes > text_bytes")
        .drop("text_bytes")
    )
    canonical_df = (
        join_stored(lines.frame, store(mostly_removed_df, lines.size), ["digest"])
        .groupBy("template")
        .agg(F.expr("max(struct(lost_bytes, digest)).digest AS digest"))
    )
    return lookup(lines.frame, canonical_df, ["template", "digest"], "anti", lines.size)


def _assign_line_templates(
    documents: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the ``template`` and byte sizes of each candidate line (``digest``, ``line_no``)."""
    lines = _select_frequent_leaf_lines(documents, config)
    forms_df = lines.frame.groupBy("form_id", "leaf", "form").agg(
        F.count("*").alias("texts")
    )
    templates = _infer_templates(store(forms_df, lines.size), config)
    occurrences_df = lines.frame.selectExpr(
        "form_id", "digest", "text_bytes", "inline(places)"
    )
    return join_stored(occurrences_df, templates, ["form_id"]).drop("form_id")


def _tokenize_lines(documents: DataFrame) -> DataFrame:
    return (
        documents.selectExpr(f"{evaluate_once(TEXT_DIGEST)} AS digest", "text")
        .withColumn("text_bytes", F.octet_length("text"))
        .selectExpr("digest", "text_bytes", f"posexplode({_LINES}) AS (line_no, line)")
        .withColumn("line_bytes", F.octet_length("line"))
        .selectExpr("* EXCEPT (line)", f"{evaluate_once(_TOKENS)} AS tokens")
    )


def _select_frequent_leaf_lines(
    documents: DataFrame, config: TemplateTreeConfig
) -> MaterializedTable:
    """Select lines in frequent leaves. Most lines have a unique leaf and shuffle only two hashes."""
    prefix_exprs = (
        _mask_variable_token(f"get(tokens, {position})")
        for position in range(config.leading_tokens)
    )
    lines_df = (
        _tokenize_lines(documents)
        .filter("size(tokens) > 0")
        .selectExpr(
            "*", f"xxhash64({', '.join(['size(tokens)', *prefix_exprs])}) AS leaf"
        )
    )
    frequent_leaves_df = (
        lines_df.groupBy("leaf")
        .agg(F.count_distinct(F.xxhash64("digest")).alias("texts"))
        .filter(F.col("texts") >= config.min_texts)
        .select("leaf")
    )
    is_mostly_variable_sql = (
        f"2 * size(array_remove(masked, '{WILDCARD}')) < size(masked)"
    )
    return store(
        lookup(lines_df, frequent_leaves_df, ["leaf"], "semi")
        .selectExpr(
            "*",
            f"{evaluate_once(f'transform(tokens, t -> {_mask_variable_token('t')})')} AS masked",
        )
        .selectExpr(
            "*",
            f"array_join(if({is_mostly_variable_sql}, tokens, masked), ' ') AS form",
        )
        .groupBy("digest", "text_bytes", "leaf", "form")
        .agg(F.collect_set(F.struct("line_no", "line_bytes")).alias("places"))
        .selectExpr("*", "unhex(md5(form)) AS form_id")
    )


def _mask_variable_token(token: str) -> str:
    return f"if({token} RLIKE '{_VARIABLE_TOKEN_PATTERN}', '{WILDCARD}', {token})"


def _infer_templates(
    forms: MaterializedTable, config: TemplateTreeConfig
) -> MaterializedTable:
    """Infer a template for each distinct line, skipping lines with too few frequent tokens."""
    tokens_df = (
        forms.frame.selectExpr(
            "form_id", "leaf", "texts", f"{evaluate_once("split(form, ' ')")} AS tokens"
        )
        .selectExpr(
            "*", "size(tokens) AS width", "posexplode(tokens) AS (position, token)"
        )
        .withColumn("slot", F.xxhash64("leaf", "position", "token"))
        .drop("leaf", "tokens")
    )
    frequent_tokens = store(
        tokens_df.groupBy("slot")
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= config.min_texts),
        forms.size,
    )
    max_wildcards_sql = (
        f"greatest(width - {config.leading_tokens}, 0) * (1 - {config.similarity!r}BD)"
    )
    min_support_sql = "sort_array(supported.support, false)[needed - 1]"
    gap_sql = "constant.position - coalesce(get(constants, i - 1).position, -1) - 1"
    parts_sql = f"""transform(constants, (constant, i) ->
                           concat(repeat('{WILDCARD} ', {gap_sql}), constant.token))"""
    suffix_sql = (
        f"repeat(' {WILDCARD}', width - element_at(constants, -1).position - 1)"
    )
    templates_df = (
        join_stored(tokens_df, frequent_tokens, ["slot"])
        .groupBy("form_id", "width")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, token, support))) AS supported"
            )
        )
        .selectExpr("*", f"width - int({max_wildcards_sql}) AS needed")
        .filter("size(supported) >= needed")
        .selectExpr("*", f"{evaluate_once(min_support_sql)} AS weakest")
        .selectExpr(
            "*",
            f"{evaluate_once('filter(supported, t -> t.support >= weakest)')} AS constants",
        )
        .selectExpr(
            "form_id", f"concat(array_join({parts_sql}, ' '), {suffix_sql}) AS template"
        )
    )
    return store(templates_df, forms.size)
