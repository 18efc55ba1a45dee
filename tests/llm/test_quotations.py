"""Test quote-based reply linking on threads with a known structure. All messages are synthetic."""

import random
import re
import textwrap
from fractions import Fraction

from learngain.llm.quotations import build_conversations, link_replies
from tests.llm.support import generate_unique_text, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "message_id bigint, sent_at bigint, role string, text string"


def make_messages(spark, texts):
    """Build a messages DataFrame in input order, with IDs starting at 0 and alternating roles."""
    rows = [(i, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def quote_text(text):
    return re.sub("(?m)^", "> ", text)


def test_links_wrapped_trimmed_and_nested_quotations(spark):
    question = "How do I prune a pear tree? Mine is twelve years old and crowded."
    rewrapped = quote_text(textwrap.fill(question.upper(), 20)).replace("\n", "\r\n")
    cases = [
        (question, question, None, None),
        ("Is the library open today?", "Is the library open today?", None, None),
        (
            f"On Monday, Ada wrote:\r\n{rewrapped}\r\n\r\nWait for winter.",
            "Wait for winter.",
            0,
            1,
        ),
        (
            "First this.\n>Mine is twelve years old and crowded.\nThen a > b.",
            "First this.\nThen a > b.",
            0,
            1,
        ),
        ("> Is the library open today?\nYes.", "Yes.", 1, 1),
        ("> Wait for winter.\nYes.", "Yes.", 2, 1),
        ("Thanks!\n\n>> Is the library open today?\n> Yes.", "Thanks!", 4, 1),
        (" > > Wait for winter.\n > This reply was lost.\nAgreed.", "Agreed.", 2, 2),
        ("> Nobody wrote this long sentence. Yes.\nOdd.", "Odd.", None, None),
        ("> Said only later.\nSaid only later.", "Said only later.", None, None),
    ]
    linked_df = link_replies(make_messages(spark, [case[0] for case in cases]))
    actual = linked_df.select(
        "message_id", "content", "reply_to", "quote_depth"
    ).collect()
    assert_same_rows(
        actual, [(message_id, *case[1:]) for message_id, case in enumerate(cases)]
    )


def test_reply_links_to_best_match_over_more_recent_partial_match(spark):
    template = "My build fails. The log is empty. Please help me."
    cases = [
        (f"{template} Ticket 17.", None),
        (f"{template} Ticket 42.", None),
        (f"> {template} Ticket 17.\nClear the cache. Then retry.", 0),
        ("> The log is empty. Please help me. Ticket 17.\nWhich log?", 0),
        ("Clear the cache. Then retry. That is my usual advice.", None),
        ("> Clear the cache. Then retry.\nIt worked.", 2),
        (f"> {template}\nWhich ticket?", 1),
    ]
    linked_df = link_replies(make_messages(spark, [text for text, _ in cases]))
    expected = [(message_id, parent) for message_id, (_, parent) in enumerate(cases)]
    assert_same_rows(linked_df.select("message_id", "reply_to").collect(), expected)


def test_links_with_common_sentences_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    sentence_pool = [f"Phrase {i} {'x' * rng.randrange(30)}." for i in range(30)]
    bodies = [rng.sample(sentence_pool, rng.randint(1, 6)) for _ in range(300)]
    quotations = [
        rng.sample([*sentence_pool, "Lost."], rng.randint(1, 6)) for _ in bodies
    ]

    def find_expected_parent(message_id):
        earlier = bodies[:message_id]
        quotation = quotations[message_id]
        weights = {
            sentence: Fraction(
                len(re.sub(r"\W", "", sentence)),
                max(sum(sentence in body for body in earlier), 1),
            )
            for sentence in quotation
        }
        scores = [
            sum(weights.get(sentence, 0) for sentence in body) / sum(weights.values())
            for body in earlier
        ]
        candidates = [
            (body == quotation, scores[i], i)
            for i, body in enumerate(earlier)
            if scores[i] >= 0.5
        ]
        return max(candidates)[-1] if candidates else None

    texts = [
        f"> {' '.join(quotation)}\n{' '.join(body)}"
        for quotation, body in zip(quotations, bodies, strict=True)
    ]
    actual = dict(
        link_replies(make_messages(spark, texts))
        .select("message_id", "reply_to")
        .collect()
    )
    assert sum(
        actual[message_id] == find_expected_parent(message_id)
        for message_id in range(len(texts))
    ) == len(texts)


def test_rebuilds_threads_with_high_fan_out_and_long_reply_chain(spark, as_if_large):
    rng = random.Random(0)
    parents = [None, *range(40)] + [
        rng.choice([None, 0, 0, rng.randrange(i)]) for i in range(41, 200)
    ]
    contents = [" ".join(generate_unique_text(i, 6)) for i in range(200)]
    texts = []
    chains = []
    for message_id, parent in enumerate(parents):
        texts.append(
            contents[message_id]
            if parent is None
            else f"{quote_text(texts[parent])}\n{contents[message_id]}"
        )
        if parent_chains := [chain for _, chain in chains if chain[-1] == parent]:
            parent_chains[0].append(message_id)
        else:
            chains.append(
                (message_id, [message_id] if parent is None else [parent, message_id])
            )
    expected = [
        (
            conversation_id,
            start // 16,
            [
                (message_id, contents[message_id])
                for message_id in chain[start : start + 16]
            ],
        )
        for conversation_id, chain in chains
        for start in range(0, len(chain), 16)
    ]
    rows = build_conversations(make_messages(spark, texts), max_turns=16).collect()
    actual = [
        (
            row.conversation_id,
            row.part,
            [(turn.message_id, turn.content) for turn in row.turns],
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_formats_edge_case_rows_without_python_udfs(spark):
    long_text = ". ".join(generate_unique_text("long", 20_000))
    rows = [
        (1, None, None, "Hello there."),
        (2, 5, "assistant", "> Hello there.\nHi."),
        (3, 5, "user", None),
    ]
    rows += [
        rows[1],
        (None, 6, "user", "> Hi.\nBye."),
        (3, 5, "system", ""),
        (4, 7, "user", long_text),
    ]
    rows += [(5, 7, "assistant", f"{'>' * 5000} {long_text[-2000:]}\nToo long.")]
    result = build_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        turn_format="[%s] %s\n",
    )
    expected = [
        (1, 3, "[user] Hello there.\n[assistant] Hi.\n[user] Bye.\n"),
        (3, 1, "[user] \n"),
    ]
    expected += [
        (3, 1, "[system] \n"),
        (4, 2, f"[user] {long_text}\n[assistant] Too long.\n"),
    ]
    assert_same_rows(
        result.select("conversation_id", "n_turns", "text").collect(), expected
    )
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(make_messages(spark, [])).isEmpty()
