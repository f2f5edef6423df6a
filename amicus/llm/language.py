"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is lower-cased and read as UTF-8 bytes; anything in ASCII that is not a letter separates
words. Every word, with a space on either side, gives its 2-, 3- and 4-byte pieces, and each piece
hashes to a row of an embedding table. The mean embedding of a text goes through a linear softmax
with one output per language. Training is plain stochastic gradient descent in numpy; the product
of embeddings and output weights is then one small table (buckets x languages), so that a
prediction is a lookup and a mean over the whole text.

A softmax always prefers some language, so texts in none of them are told by another measure: the
share of their pieces that are common in the learned texts of any language. Texts that mix known
languages have as many of those as others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amicus.llm.samples import first_of_each

UNDETERMINED = "und"
BUCKETS = 1 << 16
PIECES = (2, 3, 4)
BLOCK = 1 << 20
# So many known pieces are added to every text, so that a few odd words alone do not decide.
BENEFIT = 100

_SPACED = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_LETTER = regex.compile(r"\p{L}")
RESULT = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def has_letter(text: str | None) -> bool:
    return text is not None and _LETTER.search(text) is not None


def spaced_bytes(text: str) -> bytes:
    """The text's lower-cased words as bytes, with a space before, between and after them."""
    return b" " + text.lower().encode("utf-8", "replace").translate(_SPACED) + b" "


def piece_buckets(data: np.ndarray):
    """For each piece length, the bucket of the piece that starts at every byte, or BUCKETS.

    BUCKETS stands for no piece: one that runs over a word's end or past the data.
    """
    wide = data.astype(np.uint32)
    space = data == 0x20
    for n in PIECES:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        code = wide[:size].copy()
        cut = space[:size] & space[1 : size + 1] if n == 2 else space[1 : size + 1].copy()
        for k in range(1, n):
            code = (code << np.uint32(8)) | wide[k : k + size]
            if 1 < k < n - 1:
                cut |= space[k : k + size]
        bucket = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(16)
        bucket[cut] = BUCKETS
        yield bucket


def _piece_sums(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the table's rows over all pieces of whole texts, and the numbers of pieces.

    Texts are read in blocks, so that a long one needs little memory.
    """
    total = np.zeros((len(texts), table.shape[1]))
    count = np.zeros(len(texts))
    parts, owners, size = [], [], 0

    def flush():
        nonlocal parts, owners, size
        if not parts:
            return
        data = np.frombuffer(b"".join(parts), np.uint8)
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        for bucket in piece_buckets(data):
            at = starts[starts < len(bucket)]
            who = owners[: len(at)]
            np.add.at(total, who, np.add.reduceat(table[bucket], at, axis=0))
            np.add.at(count, who, np.add.reduceat((bucket < BUCKETS).astype(np.int64), at))
        parts, owners, size = [], [], 0

    for i, text in enumerate(texts):
        data = spaced_bytes(text)
        begin = 0
        while begin < len(data) - 1:
            end = min(begin + BLOCK, len(data))
            if end < len(data):  # cut at a space, which both parts keep: no piece is lost
                end = max(data.rfind(b" ", begin + 1, end) + 1, 0) or end
            parts.append(data[begin:end])
            owners.append(i)
            size += end - begin
            begin = end - 1 if end < len(data) else end
            if size >= BLOCK:
                flush()
    flush()
    return total, count


def _familiar(known: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The share of known pieces, with BENEFIT more of them for every text."""
    return ((known.T + BENEFIT) / (count + BENEFIT)).T


@dataclass
class LanguageModel:
    """What a prediction needs: one score per bucket and language, and the calibration."""

    languages: list[str]
    table: np.ndarray  # (BUCKETS + 1, languages + 1); the last column marks known pieces, the last row is zero
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Uncalibrated scores of whole texts."""
        total, count = _piece_sums(texts, self.table)
        return total[:, :-1] / np.maximum(count, 1)[:, None] + self.bias

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probabilities, and whether it is in known languages at all."""
        total, count = _piece_sums(texts, self.table)
        scores = total[:, :-1] / np.maximum(count, 1)[:, None] + self.bias
        return _softmax(scores / self.temperature), _familiar(total[:, -1], count) >= self.threshold


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _snippets(data: bytes, rng: np.random.Generator, n: int):
    """Random stretches of whole words from anywhere in a text, short and long."""
    for _ in range(n):
        size = int(rng.integers(20, 300))
        begin = data.rfind(b" ", 0, int(rng.integers(0, max(len(data) - size, 0) + 1)) + 1)
        yield data[max(begin, 0) : begin + size + 1] + b" "


def train_language_model(
    texts: list[str],
    languages: list[str],
    dimensions: int = 16,
    epochs: int = 6,
    rate: float = 20.0,
    false_rejections: float = 0.001,
    seed: int = 7,
) -> LanguageModel:
    """Fit on labelled texts; every fifth text is kept back to calibrate.

    On those kept back, one temperature is fitted so that probabilities are honest. The share of
    known pieces below which texts are rejected is set on them too, see :func:`_least_familiar`.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(0))
    label = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    fit = [i for i in range(len(texts)) if i % 5 or len(texts) < 20]
    data = {i: spaced_bytes(texts[i]) for i in fit}
    table = rng.normal(0, 1 / dimensions, (BUCKETS + 1, dimensions)).astype(np.float32)
    weights = np.zeros((len(names), dimensions), np.float32)
    bias = np.zeros(len(names), np.float32)
    steps, total = 0, epochs * len(fit)
    for _ in range(epochs):
        for i in rng.permutation(fit):
            for snippet in _snippets(data[i], rng, 1):
                bucket = np.concatenate(list(piece_buckets(np.frombuffer(snippet, np.uint8))))
                bucket = bucket[bucket < BUCKETS]
                if not len(bucket):
                    continue
                mean = table[bucket].mean(axis=0)
                gap = _softmax((weights @ mean + bias)[None])[0].astype(np.float32)
                gap[label[i]] -= 1
                step = rate * (1 - steps / total)
                back = (step / len(bucket)) * (gap @ weights)
                weights -= 0.1 * step * np.outer(gap, mean)
                bias -= 0.001 * step * gap
                np.subtract.at(table, bucket, back)
            steps += 1
    table[BUCKETS] = 0
    common = np.zeros((BUCKETS + 1, len(names)), bool)
    for k in range(len(names)):
        seen = np.zeros(BUCKETS + 1, np.int64)
        for i in fit:
            if label[i] == k:
                for bucket in piece_buckets(np.frombuffer(data[i], np.uint8)):
                    seen += np.bincount(bucket, minlength=BUCKETS + 1)
        seen[BUCKETS] = 0
        common[:, k] = seen > seen.sum() / BUCKETS
    model = LanguageModel(names, np.column_stack((table @ weights.T, common.any(axis=1))).astype(np.float32), bias)
    kept = [i for i in range(len(texts)) if not i % 5]
    scores, truth = model.scores([texts[i] for i in kept]), label[kept]
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(kept)), truth] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    if len(fit) < len(texts):
        model.threshold = _least_familiar([texts[i] for i in kept], truth, common, false_rejections)
    return model


def _least_familiar(texts: list[str], label: np.ndarray, common: np.ndarray, false_rejections: float) -> float:
    """The least share of known pieces for a text to be accepted, from texts that were not learned.

    Each language in turn plays the unknown one. The threshold lies halfway between what its texts
    then have and what at most ``false_rejections`` of all texts fall below otherwise. A single
    language leaves none to compare with: then it lies as far below that as typical texts above.
    """
    n = common.shape[1]
    others = [common[:, [j for j in range(n) if j != k]].any(axis=1) for k in range(n)]
    share = _familiar(*_piece_sums(texts, np.column_stack((common.any(axis=1), *others)).astype(np.float32)))
    known = np.sort(share[:, 0])
    low = known[int(false_rejections * len(known))]
    if n == 1:
        return float(2 * low - np.median(known))
    unknown = max(np.median(share[label == k, k + 1]) for k in set(label.tolist()))
    return float(min(low, (low + unknown) / 2))


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_rows: int = 4000,
    **options,
) -> LanguageModel:
    """Train on at most ``max_rows`` labelled rows, as many of each language, the first by hashed key.

    The bound keeps the training set on the driver small whatever the table's size, and equal parts
    let a rare language be learned as well as the others. Rows without
    a label or a letter are no examples; repeated texts count once.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    found = first_of_each(usable, lang, key, max_rows).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = {r.text: r for r in sorted(found.collect()) if has_letter(r.text)}
    return train_language_model(list(rows), [r.lang for r in rows.values()], **options)


def identify_language(spark, model: LanguageModel, text: Column) -> Column:
    """A struct column (lang_pred, score, accepted) for a text column, from the whole text.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0 if the text is null or
    has no letter. ``accepted`` is false for those and for texts in languages that the model does
    not know, whatever their score.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def predict(column: pa.Array) -> pa.Array:
        model = shared.value
        texts = column.to_pylist()
        known = [i for i, x in enumerate(texts) if model.languages and has_letter(x)]
        names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        if known:
            p, accepted[known] = model.judge([texts[i] for i in known])
            best = p.argmax(axis=1)
            score[known] = np.clip(p.max(axis=1), 0.0, 1.0)
            for i, b in zip(known, best):
                names[i] = model.languages[b]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], names=RESULT.names
        )

    return predict(text)
