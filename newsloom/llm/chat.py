"""Chat formatting by prefix-target expansion, using only native DataFrame operations.

A turn is formatted as ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role or
text contains one of the four markers, a backslash is inserted after its ``<``. Already escaped
markers get one more backslash, so escaping is reversible. All other text is left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import join_stored
from newsloom.workspace import store

ASSISTANT = "assistant"
PART_BYTES = 64 << 20

_OPENING = "<turn><role>"
_SEPARATOR = "</role>"
_CLOSING = "</turn>\n"
_MARKER_TAIL = r"(\\*+/?(?:turn|role)>)"

_LOSS_TEXT = "concat_ws('', sort_array(replies).text)"
_LOSS_STATS = f"struct(bigint(length({_LOSS_TEXT})) AS loss_chars, sha2({_LOSS_TEXT}, 256) AS loss_sha256)"


def escape(text: Column) -> Column:
    """Escape all turn and role markers in ``text``."""
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def build_prefix_target_examples(
    turns: DataFrame, keep_unanswered: bool = False, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Each example has ``conv_id``, ``n_turns`` and a ``text`` with all turns up to and including its
    reply. The loss mask covers only that reply: the code points from ``loss_start`` (zero-based)
    to ``loss_end`` (exclusive). With ``keep_unanswered``, a conversation that does not end in a
    reply also yields an example of all its turns with ``trainable`` false and an empty mask, so
    that no turn is dropped.

    Output size is quadratic in conversation length. A conversation whose output may exceed
    ``part_bytes`` is split across tasks: each example is assigned to one ``part`` out of
    ``parts``. Text is never truncated, so the longest example must still fit in a task's memory.

    Null roles and texts are treated as empty, and null ids as one conversation. Rows are ordered
    by turn (nulls last), then by role and text; duplicate rows are kept. Other columns are
    ignored, and empty input yields no examples.
    """
    normalized_turns = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    conversations = (
        _replicate_per_part(normalized_turns, part_bytes)
        .groupBy("conv_id", "part", "parts")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(turn IS NULL, turn, role, text))) AS turns"
            )
        )
    )
    escaped_bodies = F.transform("turns", lambda turn: escape(turn.text))
    formatted_turns = F.zip_with("turns.role", "bodies", _format_turn)
    is_last_turn = F.col("n_turns") == F.size("written")
    loss_end = F.length("text").cast("long") - len(_CLOSING)
    return (
        conversations.withColumn("bodies", escaped_bodies)
        .withColumn("written", formatted_turns)
        .select("*", F.posexplode("turns.role").alias("position", "role"))
        .selectExpr(
            "*", "position + 1 AS n_turns", f"role = '{ASSISTANT}' AS trainable"
        )
        .filter("pmod(xxhash64(position), parts) = part")
        .filter(F.col("trainable") | (is_last_turn & keep_unanswered))
        .withColumn("text", F.expr("concat_ws('', slice(written, 1, n_turns))"))
        .select(
            "conv_id",
            F.col("n_turns").cast("long"),
            "text",
            "trainable",
            (loss_end - F.expr("if(trainable, length(bodies[position]), 0)")).alias(
                "loss_start"
            ),
            loss_end.alias("loss_end"),
            "part",
            "parts",
        )
    )


def _replicate_per_part(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Replicate each conversation's turns once per output part.

    Parts are capped at the reply count, which keeps the replicated data close to the output size.
    """
    keyed_turns = turns.withColumn("key", F.xxhash64("conv_id"))
    num_replies = f"count_if(role = '{ASSISTANT}')"
    marker_bytes = len(_OPENING + _SEPARATOR + _CLOSING)
    size = f"sum(octet_length(role) + octet_length(text) + {marker_bytes})"
    num_parts = F.expr(
        f"least(ceil({size} / {part_bytes} * {num_replies}), {num_replies}) AS parts"
    )
    part_counts = store(keyed_turns.groupBy("key").agg(num_parts).filter("parts > 1"))
    return (
        join_stored(keyed_turns, part_counts, ["key"], "left")
        .withColumn("parts", F.expr("coalesce(parts, 1)"))
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    )


def _format_turn(role: Column, body: Column) -> Column:
    return F.concat(
        F.lit(_OPENING), escape(role), F.lit(_SEPARATOR), body, F.lit(_CLOSING)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, _SEPARATOR, 1), F.lit(len(_OPENING) + 1)
        )
        body = F.substring_index(turn, _SEPARATOR, -1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSING), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile the examples with the source.

    ``n_turns`` and ``turns_sha256`` (over each turn's role, newline, text, newline) come from
    parsing the longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of
    all loss masks, in order. ``formatted_chars`` is the total length of all examples.
    Replies are shuffled a second time only for multi-part conversations.
    """
    loss_text = F.expr("substr(text, int(loss_start) + 1, int(loss_end - loss_start))")
    transcript = (
        r"concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n')))"
    )
    part_stats = (
        examples.groupBy("conv_id", "part", "parts")
        .agg(
            parse_turns(F.max_by("text", "n_turns")).alias("turns"),
            F.collect_list(
                F.struct("n_turns", unescape(loss_text).alias("text"))
            ).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({transcript}, 256) AS turns_sha256",
            f"if(parts = 1, {_LOSS_STATS}, NULL) AS loss",
            "if(parts = 1, NULL, replies) AS replies",
            "formatted_chars",
        )
    )
    return (
        part_stats.groupBy("conv_id")
        .agg(
            F.expr("max(struct(n_turns, turns_sha256)) AS longest"),
            F.expr("max(loss) AS loss"),
            F.expr("flatten(collect_list(replies)) AS replies"),
            F.expr("sum(formatted_chars) AS formatted_chars"),
        )
        .withColumn("loss", F.expr(f"coalesce(loss, {_LOSS_STATS})"))
        .select("conv_id", "longest.*", "loss.*", "formatted_chars")
    )
