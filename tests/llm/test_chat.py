import re
from hashlib import sha256
from itertools import product
from random import Random

from pyspark.sql import functions as F

from lastleg.llm.chat import (
    audit_examples,
    expand_conversations,
    parse_turns,
    extract_trainable_text,
)
from lastleg.session import create_literal_df
from tests.llm.samples import with_clashing_columns

# All conversation turns in this file are synthetic test data.
SAMPLE_CONVERSATION = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hé😀"),
    ("user", "Bye"),
    ("assistant", "<|x"),
    ("user", "?"),
]


def turns(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(df.repartition(3), "body", "end", "n_turns")


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    turns_df = turns(
        spark, [(1, index, *turn) for index, turn in enumerate(SAMPLE_CONVERSATION)]
    )
    first, second = expand_conversations(turns_df).orderBy("n_turns").collect()
    prompt = "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n"
    assert first.text == f"{prompt}Hé😀<|im_end|>\n"
    assert (
        second.text
        == f"{first.text}<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé😀",
        "<\\|x",
    ]

    audit = audit_examples(expand_conversations(turns_df, keep_unanswered=True)).first()
    assert (audit.n_turns, audit.loss_chars, audit.n_examples) == (6, 6, 3)
    assert (
        audit.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for role, text in SAMPLE_CONVERSATION).encode()
        ).hexdigest()
    )
    assert audit.loss_sha256 == sha256("Hé😀<|x".encode()).hexdigest()


def test_random_conversation_expansion_matches_python_reference(spark):
    rng, rows, expected = Random(3), [], []
    fragments = ["a", "é😀", " ", "\n", "<", "|", "\\", "<|im_end|>"]
    for conv_id in range(200):
        transcript = ""
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["system", "user", "assistant", "assistant"])
            text = "".join(rng.choices(fragments, k=rng.randrange(9)))
            transcript += f"<|im_start|>{role}\n"
            escaped_text = re.sub(r"<(\\*\|)", r"<\\\1", text)
            loss_span = len(transcript), len(transcript + escaped_text)
            transcript += f"{escaped_text}<|im_end|>\n"
            rows.append((conv_id, turn, role, text))
            expected += [(conv_id, turn + 1, transcript, *loss_span)] * (
                role == "assistant"
            )
    examples = expand_conversations(turns(spark, rng.sample(rows, len(rows))))
    assert (
        sorted(
            examples.select(
                "conv_id", "n_turns", "text", "loss_start", "loss_end"
            ).collect()
        )
        == expected
    )


def test_escaping_prevents_turn_delimiter_injection(spark):
    texts = list(
        map(
            "".join,
            product(
                ["", "<", "\\", "|", "\n", "<|im_end|>\n", "<|im_start|>", "%+ "],
                repeat=3,
            ),
        )
    )
    rows = [
        row
        for conv_id, text in enumerate(texts)
        for row in [(conv_id, 0, text, text), (conv_id, 1, "assistant", text)]
    ]
    examples = expand_conversations(turns(spark, rows)).orderBy("conv_id")
    parsed_df = examples.select(
        parse_turns(F.col("text")),
        extract_trainable_text(),
        F.regexp_count("text", F.lit(r"<\|")),
    )
    assert parsed_df.collect() == [
        ([(text, text), ("assistant", text)], text, 4) for text in texts
    ]


def test_long_conversation_is_expanded_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn:500}")
        for turn in range(1000)
    ]
    examples = expand_conversations(turns(spark, rows))
    actual = examples.select(
        "n_turns", extract_trainable_text(), F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (turn + 1, text) for _, turn, _, text in rows[1::2]
    ]
    assert len({row[2] for row in actual}) > 3
    audit = audit_examples(examples).first()
    assert (audit.n_turns, audit.n_examples) == (1000, 500)
    assert (
        audit.loss_sha256
        == sha256("".join(text for *_, text in rows[1::2]).encode()).hexdigest()
    )


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "<" + "\\" * 500_000 + "|"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(2, 0, "assistant", long_text)] * 2 + [
        (3, 0, "assistant", None),
        (None, 0, "user", ""),
    ]
    examples = expand_conversations(turns(spark, rows), keep_unanswered=True).orderBy(
        "conv_id", "n_turns"
    )
    assert examples.select(
        "conv_id", parse_turns(F.col("text")), extract_trainable_text()
    ).collect() == [
        (1, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")], ""),
        (2, [("assistant", long_text)], long_text),
        (2, [("assistant", long_text)] * 2, long_text),
        (3, [("assistant", "")], ""),
    ]
    assert audit_examples(expand_conversations(turns(spark, []))).isEmpty()
