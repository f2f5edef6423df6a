"""Chat training samples: whole conversations as text and token ids, with a loss mask on what to learn.

A conversation is rendered whole and encoded once. The tokenizer tells which characters each token
covers; the spans of the turns to learn are looked up in these offsets by binary search. Marks are
tokens of their own, so no token lies across the edge of a turn. Marks inside texts get a backslash,
so no text can pass for a mark, and reading a sample gives back every turn as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from amicus.llm.row_streams import map_rows

SAMPLE_CHARS = 64 << 20


@dataclass(frozen=True)
class Template:
    """``begin``, then for each turn ``head`` role ``body`` text ``end``. ``others`` are marks with a meaning elsewhere.

    No mark may hold a backslash, start another one, or hold a mark's first character further on.
    """

    begin: str = "<s>"
    head: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"
    others: tuple[str, ...] = ()

    @property
    def marks(self) -> list[str]:
        return list(dict.fromkeys([self.begin, self.head, self.body, self.end, *self.others]))

    def __post_init__(self):
        marks, firsts = self.marks, {m[:1] for m in self.marks}
        for mark in marks:
            if len(mark) < 2 or "\\" in mark or firsts & set(mark[1:]) or any(m != mark and m.startswith(mark) for m in marks):
                raise ValueError(f"unsuitable mark: {mark!r}")

    @cached_property
    def _mark(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in self.marks))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(m[0])}\\(?=\\*{re.escape(m[1:])})" for m in self.marks))

    def escape(self, text: str) -> str:
        """``text`` with one more backslash after the first character of every mark, escaped ones included."""
        return self._mark.sub(lambda m: m.group() + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m.group()[0], text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The sample of some (role, text) turns, and where each text starts and ends in it."""
        parts, spans, at = [self.begin], [], len(self.begin)
        for role, text in turns:
            opening, inner = f"{self.head}{self.escape(role)}{self.body}", self.escape(text)
            spans.append((at + len(opening), at + len(opening) + len(inner)))
            parts += [opening, inner, self.end]
            at = spans[-1][1] + len(self.end)
        return "".join(parts), spans

    def parse(self, sample: str) -> Iterator[tuple[str, str]]:
        """The (role, text) turns of a rendered sample."""
        for turn in sample[len(self.begin) :].split(self.end)[:-1]:
            role, text = turn[len(self.head) :].split(self.body)
            yield self.unescape(role), self.unescape(text)


def tokens_within(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens share characters with one of the sorted, separate ``spans``, by binary search."""
    first = np.searchsorted(ends, spans[:, 0], "right")
    behind = np.searchsorted(starts, spans[:, 1], "left")
    filled = spans[:, 0] < spans[:, 1]
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first[filled], 1)
    np.add.at(change, behind[filled], -1)
    return np.cumsum(change[:-1]) > 0


_tokenizers: dict[tuple[str, Template], Tokenizer] = {}


def _tokenizer(definition: str, template: Template) -> Tokenizer:
    """The tokenizer, in which the template's marks are tokens; kept for this process's later tasks."""
    if (definition, template) not in _tokenizers:
        made = Tokenizer.from_str(definition)
        made.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in template.marks])
        _tokenizers[definition, template] = made
    return _tokenizers[definition, template]


def template_for(definition: str) -> Template:
    """The usual template, which also escapes the strings that a tokenizer takes for special tokens."""
    own = Tokenizer.from_str(definition).get_added_tokens_decoder()
    return Template(others=tuple(own[i].content for i in sorted(own)))


SAMPLES = "conv_id {key}, part int, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def format_conversations(rows: DataFrame, tokenizer: str, template: Template, learn: str = "assistant") -> DataFrame:
    """Samples (conv_id, part, text, ids, starts, ends, loss) of conversations in (conv_id, turn, role, text) rows.

    ``tokenizer`` is a tokenizer's JSON definition; it should keep all characters, as byte-level ones do.
    The template's marks get the ids after its own. Token i covers the characters from ``starts[i]`` up
    to ``ends[i]``, and ``loss[i]`` tells whether it belongs to a text of the role ``learn``.

    Turns go by number, null first, and those of one number by role and text, repeated ones included.
    Null roles and texts are empty; other columns are ignored; an empty table stays empty. A conversation
    is one sample, part 0. Only one of more than 64 million characters goes on in further parts, each of
    whole turns, so that no sample outgrows a task; parts follow each other in order.
    """

    def samples(turns):
        made = _tokenizer(tokenizer, template)
        key, part, held, size = None, 0, [], 0

        def sample():
            text, spans = template.render(held)
            found = made.encode(text, add_special_tokens=False)
            offsets = np.array(found.offsets, np.int32).reshape(-1, 2)
            wanted = [s for s, (role, _) in zip(spans, held, strict=True) if role == learn]
            loss = tokens_within(np.array(wanted, np.int64).reshape(-1, 2), offsets[:, 0], offsets[:, 1])
            return key, part, text, found.ids, offsets[:, 0], offsets[:, 1], loss

        for one, role, text in turns:
            if held and (one != key or size >= SAMPLE_CHARS):
                yield sample()
                part, held, size = (part + 1 if one == key else 0), [], 0
            key = one
            held.append((role, text))
            size += len(text)
        if held:
            yield sample()

    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return map_rows(
        ordered.select("conv_id", "role", "text"), samples, SAMPLES.format(key=rows.schema["conv_id"].dataType.simpleString())
    )


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> Iterator[str]:
    """The stretches of a sample's text under its loss mask, marks still escaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss, [0]])))
    for first, behind in edges.reshape(-1, 2).tolist():
        yield text[starts[first] : ends[behind - 1]]


CONTENTS = "conv_id {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def sample_contents(samples: DataFrame, template: Template) -> DataFrame:
    """What the samples of :func:`format_conversations` say, one row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of every turn as read from the sample;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask, without the template's backslashes.
    """

    def read(rows):
        key, found = None, None

        def contents():
            turns, chars, size, all_turns, learned = found
            return key, turns, all_turns.hexdigest(), chars, learned.hexdigest(), size

        for one, part, text, starts, ends, loss in rows:
            if part == 0:
                if found:
                    yield contents()
                key, found = one, [0, 0, 0, sha256(), sha256()]
            for role, said in template.parse(text):
                found[0] += 1
                found[3].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
            for escaped in learned_texts(text, starts, ends, loss):
                said = template.unescape(escaped)
                found[1] += len(said)
                found[4].update(said.encode("utf-8", "replace"))
            found[2] += len(text)
        if found:
            yield contents()

    read_back = samples.select("conv_id", "part", "text", "starts", "ends", "loss")
    return map_rows(read_back, read, CONTENTS.format(key=samples.schema["conv_id"].dataType.simpleString()))
