"""Finding benchmark passages in training documents with an FM-index per shard of documents.

Texts and test items are sequences of words. A shard's documents become one sequence of word
numbers; its suffixes are sorted, and the column before them goes into a wavelet matrix, whose ranks
answer backward search: each test phrase narrows to the range of suffixes that start with it, all
phrases at once. Every sixteenth suffix position is kept, and the others are reached by walking back
to one. The occurrences' word spans are merged per document.

A word that no test item holds ends every match, so only stretches of words that items do hold, long
enough for the shortest phrase, enter the index. That loses no occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 16
# Bytes that belong to words: digits, letters and everything outside ASCII; capitals become small.
_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(_SPAN)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters outside ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


@dataclass
class Phrases:
    """The distinct phrases of some test items, as numbers of words in ``vocabulary`` (from 1)."""

    vocabulary: dict[bytes, int]
    phrases: dict[int, np.ndarray]  # by length: one phrase per row
    items: dict[int, list[list[str]]]  # by length: the items that hold each phrase


def phrases_of(items: list[tuple[str, str | None]], window: int = 13) -> Phrases:
    """Every ``window`` consecutive words of an item; an item with fewer words is one phrase."""
    vocabulary: dict[bytes, int] = {}
    held: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
            held.setdefault(tuple(numbers[i : i + window]), set()).add(item)
    lengths = sorted({len(p) for p in held})
    return Phrases(
        vocabulary,
        {n: np.array([p for p in held if len(p) == n], np.int64) for n in lengths},
        {n: [sorted(held[p]) for p in held if len(p) == n] for n in lengths},
    )


class FMIndex:
    """Search in a sequence of positive numbers in which 0 separates stretches."""

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        order = self._suffixes(sequence)
        last = sequence[order - 1]
        self.size = n
        self.levels = max(1, int(sequence.max(initial=0)).bit_length())
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=1 << self.levels))])
        # The walk back stops at sampled positions and where a stretch starts.
        kept = (order % SAMPLE == 0) | (last == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]
        self.zeros, self.ranks = [], []
        column = last
        for level in reversed(range(self.levels)):
            ones = (column >> level) & 1 == 1
            self.ranks.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(n - int(ones.sum()))
            column = np.concatenate([column[~ones], column[ones]])
        numbers = np.arange(1 << self.levels)
        self.origin = self._descend(numbers, np.zeros(len(numbers), np.int64))

    @staticmethod
    def _suffixes(sequence: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the compared length until no two are equal.

        Separators differ from each other, so no comparison goes past one.
        """
        n = len(sequence)
        gaps = np.flatnonzero(sequence == 0)
        rank = sequence.astype(np.int64) + len(gaps)
        rank[gaps] = np.arange(len(gaps))
        width = 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: max(n - width, 0)] = rank[width:] + 1
            pair = rank * (int(ahead.max()) + 1) + ahead
            order = np.argsort(pair, kind="stable")
            fresh = np.concatenate([[False], np.diff(pair[order]) != 0])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh)
            if rank[order[-1]] == n - 1:
                return order
            width *= 2

    def _descend(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for k, (zeros, ranks) in enumerate(zip(self.zeros, self.ranks, strict=True)):
            one = (numbers >> (self.levels - 1 - k)) & 1 == 1
            ones = ranks[rows]
            rows = np.where(one, zeros + ones, rows - ones)
        return rows

    def _back(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where suffixes starting with a number, then those before ``rows``, begin."""
        return self.starts[numbers] + self._descend(numbers, rows) - self.origin[numbers]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For phrases of one length that occur: their row in ``phrases`` and their suffix range."""
        which = np.flatnonzero((phrases < 1 << self.levels).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for step in reversed(range(phrases.shape[1])):
            numbers = phrases[which, step]
            low, high = self._back(numbers, low), self._back(numbers, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes at ``rows``."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(rows):
            done = self.kept[rows + 1] > self.kept[rows]
            found[open_[done]] = self.positions[self.kept[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            numbers, at = np.zeros(len(rows), np.int64), rows
            for zeros, ranks in zip(self.zeros, self.ranks, strict=True):
                ones = ranks[at]
                one = ranks[at + 1] > ones
                numbers = numbers * 2 + one
                at = np.where(one, zeros + ones, at - ones)
            rows = self.starts[numbers] + at - self.origin[numbers]
            steps += 1
        return found


def _stretches(numbers: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of known words that could hold a phrase."""
    edge = np.diff(np.concatenate([[0], numbers > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = ends - starts >= shortest
    return starts[long], ends[long]


def find_phrases(texts: list[str | None], blocks: list[Phrases]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text of one shard: its words, the merged word spans of phrases and their items."""
    words = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    for known in blocks:
        if not known.phrases:
            continue
        flat = np.zeros(int(begins[-1]), np.int64)
        number = known.vocabulary.get
        for begin, some in zip(begins.tolist(), words, strict=False):
            flat[begin : begin + len(some)] = [number(w, 0) for w in some]
        starts, ends = _stretches(flat, min(known.phrases))
        if not len(starts):
            continue
        lengths = ends - starts
        first = np.cumsum(lengths + 1) - lengths  # a separator comes before every stretch
        moved = np.repeat(starts - first, lengths + 1)
        at = np.arange(len(moved)) + moved
        sequence = flat[np.maximum(at, 0)]
        sequence[first - 1] = 0
        index = FMIndex(sequence)
        for length, phrases in known.phrases.items():
            which, low, high = index.search(phrases)
            if not len(which):
                continue
            count = high - low
            phrase = np.repeat(which, count)
            rows = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            place = at[index.locate(rows)]
            doc = np.searchsorted(begins, place, side="right") - 1
            for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0).tolist():
                items[d].update(known.items[length][p])
            by_place = np.argsort(place)
            for d, p in zip(doc[by_place].tolist(), (place - begins[doc])[by_place].tolist(), strict=True):
                if spans[d] and spans[d][-1][0] <= p <= spans[d][-1][1]:
                    spans[d][-1] = (spans[d][-1][0], max(spans[d][-1][1], p + length))
                else:
                    spans[d].append((p, p + length))
    return [(int(n), _merged(s), sorted(i)) for n, s, i in zip(sizes, spans, items, strict=True)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _shards(column: pa.Array, most: int = 4 << 20) -> Iterator[list[str | None]]:
    """The texts in lists of about ``most`` characters: words and index take many times the room of their text."""
    some, size = [], 0
    for text in column:
        some.append(text.as_py())
        size += len(some[-1] or "")
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def benchmark_passages(
    text: Column,
    benchmark: DataFrame,
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_items: int = 20_000,
) -> Column:
    """A struct column (n_words, spans, items) for a text column.

    ``spans`` are the merged word ranges [start, end) that test phrases cover; ``items`` are the ids,
    as sorted strings, of the items whose phrases occur. Null texts have no words. The benchmark is
    the stated set of queries: it goes out in blocks of ``block_items`` items, each searched in turn.
    """
    context = benchmark.sparkSession.sparkContext
    shared, some = [], []
    for row in benchmark.select(F.col(item).cast("string"), F.col(item_text)).toLocalIterator():
        some.append((row[0] or "", row[1]))
        if len(some) == block_items:
            shared.append(context.broadcast(phrases_of(some, window)))
            some = []
    shared.append(context.broadcast(phrases_of(some, window)))

    @F.arrow_udf(RESULT)
    def passages(column: pa.Array) -> pa.Array:
        blocks = [b.value for b in shared]
        found = (one for texts in _shards(column) for one in find_phrases(texts, blocks))
        rows = [{"n_words": n, "spans": [{"start": a, "end": b} for a, b in s], "items": i} for n, s, i in found]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return passages(text)


def hit_words(passages: Column) -> Column:
    """How many words the merged spans cover."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(passages: Column) -> Column:
    """True when test phrases cover at least a twentieth of a document's words."""
    hit = hit_words(passages)
    return (hit > 0) & (20 * hit >= passages["n_words"])
