"""Tests for building and round-tripping prefix-target examples. All turns are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from newsloom.llm.chat import audit_examples, parse_turns, build_prefix_target_examples
from newsloom.llm.queries import chat_examples, read_table
from tests.llm.corpus import generate_sentence, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, target_text)]
    return len(turns), hashes[0], len(target_text), hashes[1]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "Hi 🙂"),
        ("assistant", "Hello"),
        ("user", "And?"),
        ("assistant", "Bye"),
    ]
    rows = [(1, 10 * n, *turn) for n, turn in enumerate([*turns, ("user", "Wait")])]
    examples_df = build_prefix_target_examples(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    )
    first, second = sorted(examples_df.collect())
    rendered_turns = [
        f"<turn><role>{role}</role>{text}</turn>\n" for role, text in turns
    ]
    assert (first.text, second.text) == (
        "".join(rendered_turns[:2]),
        "".join(rendered_turns),
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "Bye",
    ]


def test_delimiters_and_escapes_in_roles_and_texts_round_trip(spark):
    fragments = ["<", "\\", "/turn>", "</turn>\n", "<turn><role>", "</role>", "$1"]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    turns_df = spark.createDataFrame(
        [(n, 0, text, text) for n, text in enumerate(texts)], TURNS_SCHEMA
    )
    examples_df = build_prefix_target_examples(turns_df, keep_unanswered=True)
    parsed = dict(examples_df.select("conv_id", parse_turns(F.col("text"))).collect())
    assert parsed == {n: [(text, text)] for n, text in enumerate(texts)}


def test_edge_case_rows_are_ordered_and_preserved(spark):
    long_text = generate_sentence(100_000, 0)
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", "twice")] * 2,
        (1, 2, None, None),
        (2, 0, "user", "unanswered"),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    audit = audit_examples(
        build_prefix_target_examples(turns_df, keep_unanswered=True)
    ).collect()
    duplicate_turns = [("assistant", "twice")] * 2
    assert {row.conv_id: row[1:5] for row in audit} == {
        1: digest(
            [
                ("user", "a"),
                ("user", "b"),
                *duplicate_turns,
                ("", ""),
                ("assistant", "last"),
            ]
        ),
        2: digest([("user", "unanswered")]),
        None: digest([("assistant", long_text), ("assistant", "")]),
    }
    assert (
        audit_examples(build_prefix_target_examples(turns_df.limit(0))).collect() == []
    )


def test_splitting_long_conversation_across_tasks_preserves_examples(spark):
    long_conv = [
        ("assistant" if n % 2 else "user", generate_sentence(20, n)) for n in range(201)
    ]
    short_conv = long_conv[:2]
    conversations = {None: long_conv, 1: long_conv, 2: short_conv}
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    unsplit_df = build_prefix_target_examples(turns_df, keep_unanswered=True)
    split_df = build_prefix_target_examples(
        turns_df, keep_unanswered=True, part_bytes=400_000
    )
    examples = split_df.collect()
    assert Counter(row[:6] for row in examples) == Counter(
        row[:6] for row in unsplit_df.collect()
    )

    part_sizes = Counter()
    for row in examples:
        part_sizes[row.conv_id, row.part] += len(row.text)
    assert max(part_sizes.values()) < 400_000 < part_sizes.total() / 5
    audit = {row.conv_id: row[1:5] for row in audit_examples(split_df).collect()}
    assert audit == {conv_id: digest(turns) for conv_id, turns in conversations.items()}


def test_chat_examples_query_targets_each_reply_once(spark, generated_dir):
    replies_df = read_table(spark, generated_dir, "conversations").filter(
        "role = 'assistant'"
    )
    examples = chat_examples(spark, generated_dir).collect()
    targets = [
        (row.conv_id, row.text[row.loss_start : row.loss_end]) for row in examples
    ]
    assert sorted(targets) == sorted(replies_df.select("conv_id", "text").collect())
