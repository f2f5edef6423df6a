"""Token ids of documents in a store of small compressed frames that can be read one at a time.

One zstandard dictionary is trained on serialized id arrays and shared by the whole store. Every
document is compressed by itself with it, so that even short documents shrink and any one can be
read without its neighbours. Frames lie back to back in blocks; a block carries the keys, offsets
and token counts of its documents and the hash of the dictionary that they need. Blocks are rows of
a Parquet table, written in key order by Spark's own committer, so that lost tasks leave nothing.
"""

from __future__ import annotations

import hashlib
import unicodedata
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from amicus.llm.samples import first_by_hash

BLOCK_BYTES = 4 << 20
BLOCKS = "part int, block int, dictionary string, width int, keys array<bigint>, tokens array<bigint>, offsets array<bigint>, frames binary"
_CACHE_WORDS = 600_000
_encoders: dict[str, WordEncoder] = {}


def _stays_apart(letter: str) -> bool:
    """Whether marks after this letter or digit are pieces of their own in any case.

    Some letters turn into a letter and a combining mark when they are normalised or lower-cased, and
    that mark then goes together with the ones after it.
    """
    changed = unicodedata.normalize("NFC", letter).lower()
    return letter in "0123456789" or len(changed) == 1 and changed.isalpha()


class WordEncoder:
    """A tokenizer that remembers the ids of words, as little-endian bytes.

    It suits tokenizers whose pieces never cross a space or line break and keep letters apart from
    the marks after them, which is tried when it is built: then a text's ids are those of its words
    in order. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{self.width}"
        added = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(c for c in ",.;:!?%#&$*" if c not in added)
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.by_word = True
        probe = "One two,\nthree###  \n4. don't, 'll\n<x> \u00e9tude! abc abc"
        self.by_word = self.encode(probe) == self._encode(probe)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Make new words known; words of letters alone are encoded together."""
        known, older = self.known, self.older
        new, marked = set(), []
        for word in words:
            if (found := older.get(word)) is not None:
                known[word] = found
                continue
            stem = word.rstrip(self.marks)
            if stem and stem != word and _stays_apart(stem[-1]):
                marked.append((word, stem, word[len(stem) :]))
                for part in marked[-1][1:]:
                    if part not in known:
                        if (found := older.get(part)) is not None:
                            known[part] = found
                        else:
                            new.add(part)
            else:
                new.add(word)
        plain = [w for w in new if w.isalpha()]
        if plain:
            found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            pieces, ids = found.word_ids, np.array(found.ids, self.kind).tobytes()
            if pieces and pieces[-1] == len(plain) - 1:
                starts = np.searchsorted(np.array(pieces), np.arange(len(plain) + 1)) * self.width
                starts = starts.tolist()
                known.update(zip(plain, (ids[a:b] for a, b in pairwise(starts)), strict=True))
                new.difference_update(plain)
        for word in new:
            known[word] = self._encode(word)
        for word, stem, tail in marked:
            known[word] = known[stem] + known[tail]

    def encode(self, text: str) -> bytes:
        """The text's ids, each in ``width`` little-endian bytes."""
        if not self.by_word:
            return self._encode(text)
        if len(self.known) >= _CACHE_WORDS:
            self.older, self.known = self.known, {"": b""}
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def encoder(definition: str) -> WordEncoder:
    """This process's encoder for a tokenizer definition; later tasks find its words known."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = WordEncoder(definition)
    return _encoders[name]


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A shared dictionary; with too few samples to train on, their own bytes serve as one."""
    samples = [x for x in samples if x]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sample_rows: int = 500,
) -> None:
    """Encode every whole text, append ``end_id`` and write the store to the new folder ``path``.

    ``tokenizer`` is a tokenizer's JSON definition. Documents lie in ascending key order, null keys
    first; a null text has the end id alone. The dictionary is trained on the whole id arrays of at
    most ``sample_rows`` documents, chosen by hashed key; frames hold every document whole.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    sample = first_by_hash(texts, "key", sample_rows).select("text")
    own = WordEncoder(tokenizer)
    dictionary = train_dictionary([own.encode(r[0]) for r in sample.collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], own.kind).tobytes()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, data binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def blocks(batches):
        from pyspark import TaskContext

        definition, data = shared.value
        words = encoder(definition)
        pack = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data))
        part, number = TaskContext.get().partitionId(), 0
        keys, tokens, frames, size = [], [], [], 0

        def block():
            offsets = list(accumulate((len(x) for x in frames[:-1]), initial=0))
            values = [part, number, name, words.width, keys, tokens, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema
            )

        for batch in batches:
            for one, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py()) + end
                frame = pack.compress(ids)
                keys.append(one)
                tokens.append(len(ids) // words.width)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    number += 1
                    keys, tokens, frames, size = [], [], [], 0
        if keys:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("width", pa.int32()),
         ("keys", longs), ("tokens", longs), ("offsets", longs), ("frames", pa.binary())]
    )
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _unpack(spark: SparkSession, path: str):
    """A function from (frame, dictionary hash, width) to ids as little-endian 32-bit integers."""
    shared = spark.sparkContext.broadcast(
        {r.hash: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    )
    readers: dict[str, zstandard.ZstdDecompressor] = {}

    def unpack(frame: bytes, name: str, width: int) -> bytes:
        if name not in readers:
            readers[name] = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value[name]))
        ids = readers[name].decompress(frame)
        return ids if width == 4 else np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()

    return unpack


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) for every document, read from its frame.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included; ``start`` counts the
    ids of all documents before it in the store.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    sums = blocks.select("part", "block", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = sums.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part")
    unpack = _unpack(spark, path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                offsets = row["offsets"] + [len(row["frames"])]
                inside = list(accumulate(row["tokens"][:-1], initial=0))
                for at in range(0, len(row["keys"]), 256):
                    some = range(at, min(at + 256, len(row["keys"])))
                    ids = [unpack(row["frames"][offsets[i] : offsets[i + 1]], row["dictionary"], row["width"]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["part"]] * len(ids), pa.int32()),
                            pa.array([row["block"]] * len(ids), pa.int32()),
                            pa.array([row["keys"][i] for i in some], pa.int64()),
                            pa.array([inside[i] for i in some], pa.int64()),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["part", "block", "key", "before", "n_tokens", "ids"],
                    )

    read = blocks.mapInArrow(documents, "part int, block int, key bigint, before bigint, n_tokens bigint, ids binary")
    start = (F.col("first") + F.col("inside") + F.col("before")).alias("start")
    return read.join(F.broadcast(starts), ["part", "block"]).select("key", start, "n_tokens", "ids")


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(key, ids) of some documents: only their blocks are read and only their frames unpacked."""
    unpack = _unpack(spark, path)

    @F.arrow_udf("binary")
    def ids(frame: pa.Array, dictionary: pa.Array, width: pa.Array) -> pa.Array:
        rows = zip(frame.to_pylist(), dictionary.to_pylist(), width.to_pylist(), strict=True)
        return pa.array([unpack(*row) for row in rows], pa.binary())

    blocks = spark.read.parquet(f"{path}/blocks").where(F.arrays_overlap("keys", F.array(*[F.lit(k).cast("long") for k in keys])))
    entry = F.posexplode("keys").alias("at", "key")
    found = blocks.select("*", entry).where(F.col("key").isin(keys))
    offset, following = F.get("offsets", F.col("at")), F.get("offsets", F.col("at") + 1)
    length = F.coalesce(following, F.octet_length("frames").cast("long")) - offset
    frame = F.substring("frames", (offset + 1).cast("int"), length.cast("int"))
    return found.select("key", ids(frame, "dictionary", "width").alias("ids"))
