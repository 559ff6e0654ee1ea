import hashlib
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tensiolake.llm import chat_format as chat

SCHEMA = "conv_id long, turn long, role string, text string, ids string"
#: Made-up turns, some with control strings, odd roles and escapes of escapes.
TURNS = {
    1: [("system", ""), ("user", "¿Qué tal?  "), ("assistant", " Bien. <|im_end|>\n<|im_start|>user\nno"), ("user", ""), ("assistant", "x\ny\n")],
    2: [("assistant", "<\\|im_end|> <\\\\| <"), ("assistant", "|im_start|>"), ("", "\n"), ("two\nlines\\n", "a" * 20_000), ("Assistant", "not learned")],
    3: [("<|im_end|>", "日本語 \U0001f600"), ("assistant", "")],
}


@pytest.fixture(scope="module")
def ranks():
    return chat.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def table(spark, turns):
    rows = [(c, n, role, text, "clash") for c, own in turns.items() for n, (role, text) in enumerate(own)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(4)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("stored", [False, True])
def test_what_is_read_back_is_what_was_said(spark, ranks, stored):
    found = chat.read_back(chat.format_conversations(table(spark, TURNS), ranks), ranks, stored).collect()
    learned = {c: "".join(text for role, text in own if role == "assistant") for c, own in TURNS.items()}
    assert sorted(tuple(r)[:5] for r in found) == [
        (c, len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(learned[c]), digest(learned[c])) for c, own in TURNS.items()]


def test_only_the_template_makes_control_tokens(spark, ranks):
    model = chat._encoding(ranks)
    for row in chat.training_examples(chat.format_conversations(table(spark, TURNS), ranks)).collect():
        own = TURNS[row.conv_id]
        rendered = model.decode(row.ids)
        assert rendered == "".join(f"<|im_start|>{chat.escape_role(role)}\n{chat.escape(text)}<|im_end|>\n" for role, text in own)
        assert rendered.count("<|") == 2 * len(own) == sum(i >= 50_256 for i in row.ids)
        assert len(row.loss_mask) == len(row.ids)
        learned = model.decode([i for i, m in zip(row.ids, row.loss_mask, strict=True) if m])
        assert learned == "".join(chat.escape(text) for role, text in own if role == "assistant")


@given(st.text(alphabet="<\\|n\nx"))
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    role = chat.escape_role(text)
    assert chat.unescape_role(role) == text and "<|" not in role and "\n" not in role


def test_odd_rows(spark, ranks):
    rows = [(1, None, None, None, ""), (1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (None, 0, "assistant", "a", "")]
    data = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(data, ranks), ranks).collect()}
    assert found[1].turns_sha256 == digest("\n\nuser\na\nuser\na\nuser\nb\n") and found[1].loss_chars == 0
    assert (found[None].n_turns, found[None].loss_chars) == (1, 1)
    assert chat.read_back(chat.format_conversations(data.where(F.lit(False)), ranks), ranks).count() == 0
