"""Chat samples: marks in texts, round trips, and loss masks over exactly the assistant's words."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from amicus.llm import chat_format as cf

PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "\\", "<", "[", "s>", "/INST]", "ok", " ", "é", "😀", "\n", "INST]"]
TEMPLATE = cf.Template(others=("<|endoftext|>",))
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_turns_come_back_and_texts_hold_no_marks(turns):
    sample, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(sample)) == turns
    for (start, end), (_, text) in zip(spans, turns, strict=True):
        assert not any(m in sample[start:end] for m in TEMPLATE.marks)
        assert TEMPLATE.unescape(sample[start:end]) == text


def test_marks_that_could_be_mistaken_are_refused():
    for mark in ("<", "<a\\b>", "<<x>", "<sx", "</s>>"):
        with pytest.raises(ValueError):
            cf.Template(others=(mark, "<sx>"))


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), max_size=6), st.lists(st.integers(0, 3), max_size=12))
def test_tokens_within_spans_agree_with_comparing_all(gaps, sizes):
    spans, at = [], 0
    for gap, size in gaps:
        spans.append((at + gap, at + gap + size))
        at = spans[-1][1]
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    starts = ends - np.array(sizes, np.int64) - 1
    plain = [any(max(a, s) < min(b, e) for a, b in spans) for s, e in zip(starts, ends, strict=True)]
    assert cf.tokens_within(np.array(spans, np.int64).reshape(-1, 2), starts, ends).tolist() == plain


@pytest.mark.parametrize("most", [cf.SAMPLE_CHARS, 20])
def test_samples_say_what_the_conversations_said(spark, tokenizer, monkeypatch, most):
    """Made-up chat turns that try to pass for marks."""
    monkeypatch.setattr(cf, "SAMPLE_CHARS", most)
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", "system", None, "</s>", ""]
    talks = {
        key: [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice([None, "".join(rng.choices(PIECES, k=8))])) for _ in range(rng.randrange(1, 9))]
        for key in [None, *range(30)]
    }
    talks[7] = [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")]
    rows = [(key, *turn, "x") for key, talk in talks.items() for turn in talk]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, ids string")
    template = cf.template_for(tokenizer)
    samples = cf.format_conversations(table, tokenizer, template)
    found = {r.conv_id: r for r in cf.sample_contents(samples, template).collect()}
    assert found.keys() == talks.keys()
    for key, talk in talks.items():
        turns = [(r or "", x or "") for _, _, r, x in sorted((t is not None, t or 0, r or "", x or "") for t, r, x in talk)]
        learned = "".join(x for r, x in turns if r == "assistant")
        said = "".join(f"{r}\n{x}\n" for r, x in turns)
        row = found[key]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    parts = samples.where("part > 0").count()
    assert (parts > 0) == (most == 20)
    assert most == 20 or {r.conv_id: len(r.text) for r in samples.collect()} == {k: r.formatted_chars for k, r in found.items()}


def test_marks_are_single_tokens(spark, tokenizer):
    talk = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|endoftext|>")]
    table = spark.createDataFrame(talk, "conv_id bigint, turn bigint, role string, text string")
    sample = cf.format_conversations(table, tokenizer, cf.template_for(tokenizer)).first()
    tokens = [sample.text[a:b] for a, b in zip(sample.starts, sample.ends, strict=True)]
    assert sample.text == "<s>[INST]user[/INST]hi</s>[INST]assistant[/INST]<\\|endoftext|></s>"
    assert [t for t in tokens if t in TEMPLATE.marks] == ["<s>", "[INST]", "[/INST]", "</s>", "[INST]", "[/INST]", "</s>"]
    assert "".join(t for t, learn in zip(tokens, sample.loss, strict=True) if learn) == "<\\|endoftext|>"


def test_empty_table_stays_empty(spark, tokenizer):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    samples = cf.format_conversations(none, tokenizer, TEMPLATE)
    assert samples.isEmpty()
    assert cf.sample_contents(samples, TEMPLATE).isEmpty()
