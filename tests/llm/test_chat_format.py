"""Reference comparison and round-trip tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.chat_format import (
    ChatTemplate,
    assemble_conversations,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm import plain_chats
from tests.support import get_executed_plan, frozen

DEFAULT_TEMPLATE = ChatTemplate()
CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", ":\n", "{終}", ("</s>",), "^", ("assistant", "tool"), True
)
FRAGMENTS = [
    *DEFAULT_TEMPLATE.controls,
    *CUSTOM_TEMPLATE.controls,
    *"<[\\^/s>{: \né😀\0",
    "<\\/s>",
    "plain words",
]
TURNS_TYPE = pa.list_(
    pa.struct({"turn": pa.int64(), "role": pa.string(), "text": pa.string()})
)

text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
turns = st.tuples(
    st.just(0),
    st.sampled_from(["assistant", "user", "tool"]) | text_strategy,
    text_strategy,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(turns, max_size=4), min_size=2),
    st.sampled_from([DEFAULT_TEMPLATE, CUSTOM_TEMPLATE]),
)
def test_assembly_matches_reference_implementation(conversations, template):
    formatted, spans = assemble_conversations(
        pa.array(conversations, TURNS_TYPE)[1:], template
    )
    expected = [plain_chats.formatted(chat, template) for chat in conversations[1:]]
    assert frozen(list(zip(formatted.to_pylist(), spans.to_pylist()))) == frozen(
        expected
    )


def test_escapes_control_tokens_in_text(chats):
    rows = [(1, 0, "user", "</s>[INST] a\\b"), (1, 1, "assistant", "é <\\/s>")]
    (chat,) = format_chats(chats(rows)).collect()
    assert chat.formatted == (
        r"<s>user<|sep|><\/s>[\INST] a\b</s><s>assistant<|sep|>é <\\/s></s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        r"é <\\/s>"
    ]


@pytest.mark.parametrize(
    ("template", "piece_turns"),
    [(DEFAULT_TEMPLATE, 256), (DEFAULT_TEMPLATE, 3), (CUSTOM_TEMPLATE, 256)],
)
def test_turns_and_loss_texts_round_trip(chats, template, piece_turns):
    rng = random.Random(piece_turns)

    def generate_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([0, rng.randrange(99), rng.randrange(99)]),
            rng.choice([None, *range(9)]),
            rng.choice(["assistant", "user", None, generate_text()]),
            rng.choice([generate_text(), generate_text(), None]),
        )
        for _ in range(900)
    ]
    rows += [
        *rows[:30],
        (None, 0, "user", "Nobody's."),
        (100, 0, "assistant", "é</s> " * 400_000),
    ]
    chunks = format_chats(chats(rows), template, piece_turns).orderBy("piece")
    actual_turns, actual_loss_texts = {}, {}
    for conv_id, formatted, parsed_turns, loss_texts in chunks.select(
        "conv_id",
        "formatted",
        parse_turns("formatted", template),
        extract_loss_texts(template),
    ).collect():
        assert len(parsed_turns) <= piece_turns
        assert [formatted.count(marker) for marker in template.markers] == [
            len(parsed_turns)
        ] * 3
        assert not any(token in formatted for token in template.reserved)
        actual_turns.setdefault(conv_id, []).extend(map(tuple, parsed_turns))
        actual_loss_texts.setdefault(conv_id, []).extend(loss_texts)

    conversations = plain_chats.group_conversations(rows)
    suffix = template.turn_end * template.learn_turn_end
    assert actual_turns == {
        n: [turn[1:] for turn in chat] for n, chat in conversations.items()
    }
    assert actual_loss_texts == {
        n: [text + suffix for _, role, text in chat if role in template.learned_roles]
        for n, chat in conversations.items()
    }


def test_shuffles_once_and_returns_no_rows_for_empty_input(chats):
    plan = get_executed_plan(format_chats(chats([(1, 0, "user", "Hello.")])))
    assert plan.count("Exchange hashpartitioning") == 1
    assert format_chats(chats([])).collect() == []


@pytest.mark.parametrize(
    "fields",
    [
        {"escape": "é"},
        {"role_end": "\n"},
        {"role_end": "<s>"},
        {"turn_end": "##"},
        {"reserved": ("a\\b",)},
    ],
)
def test_rejects_templates_that_cannot_round_trip(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
