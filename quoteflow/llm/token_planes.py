"""Token ids in a compact binary form: byte or bit planes of fixed-size blocks.

All documents' ids form one stream in ascending ``doc_id`` order.  The stream
is cut into shards, one per written partition, and each shard into blocks of a
fixed number of ids.  A block is transposed, so that the first bytes (or bits)
of all its ids lie together, then the second ones, and so on; each such plane
is compressed with zstandard on its own.  High planes are nearly constant and
shrink to almost nothing.

A block is one row of a Parquet table: where it lies in its shard, its planes,
and the lengths of the documents that begin in it.  These columns are the
chunk index; a reader finds a document's blocks without opening any plane.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.words import text_slices

BLOCKS = (
    "shard int, block int, start long, n_ids int, planes array<binary>, doc_ids array<long>, doc_lengths array<long>"
)
BLOCK_IDS = 65_536
REMEMBERED = 1_000_000


class WordTokens(dict):
    """Ids of each word as bytes, remembered for at most ``REMEMBERED`` words.

    For vocabularies that drop white space and case, the ids of a text are
    those of its lower-case words one after another.  A word of letters goes
    straight to the vocabulary's merges, and a mark after it is looked up on its
    own; any other word takes all steps of the tokenizer.  Words that may hold a
    special token keep their case, which decides that.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.first_character = special[0][:1].encode()
        self.letters: dict[str, str | None] = {}
        apart = [mark for mark in ".,;:!?" if len(self._pieces(f"a{mark}")) == 2]
        self.marks = {mark: array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes() for mark in apart}

    def _pieces(self, text: str) -> list[str]:
        """What the merges work on, one piece after another."""
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _spelt(self, word: str) -> str | None:
        """A word of letters as one piece; none if a letter in it doesn't continue a piece."""
        for letter in set(word).difference(self.letters):
            pieces = self._pieces(f"a{letter}")
            self.letters[letter] = pieces[0][1:] if len(pieces) == 1 and pieces[0][0] == "a" else None
        spelt = list(map(self.letters.__getitem__, word))
        return None if None in spelt else "".join(spelt)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text[:-1] if text[-1] in self.marks else text
        piece = self._spelt(stem) if stem.isalpha() and is_normalized("NFC", stem) else None
        if piece is None:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif stem is text:
            ids = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
        else:
            ids = self[stem.encode()] + self.marks[text[-1]]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def _split(self, text: bytes) -> list[bytes]:
        if self.first_character not in text:
            return text.lower().split()
        return [word if self.first_character in word else word.lower() for word in text.split()]

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        return (b"".join(map(self.__getitem__, self._split(text))) for text in texts)


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def pack_block(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """The compressed planes of a block of unsigned 32-bit ids, lowest first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1).reshape(32, -1), axis=1)
    compress = zstandard.ZstdCompressor(level=level).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block; the number of planes says whether they hold bits or bytes."""
    expand = zstandard.ZstdDecompressor().decompress
    held = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes]) if n_ids else np.zeros((4, 0), np.uint8)
    if len(planes) == 32:
        bits = np.unpackbits(held, axis=1, count=n_ids).reshape(4, 8, n_ids)
        held = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")[:, :, 0]
    return np.ascontiguousarray(held.T).view("<u4").reshape(-1)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_ids: int = BLOCK_IDS, bits: bool = False
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new table at ``path``.

    ``tokenizer`` is the file of a vocabulary that drops white space and case.  A null
    or empty text has the end id alone.  Rows that share a ``doc_id`` lie next
    to each other in the order of their texts; a null ``doc_id`` comes first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens, end = TaskContext.get().partitionId(), _word_tokens(tokenizer), np.array([end_id], "<u4").tobytes()
        room, held, block = 4 * block_ids, bytearray(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []

        def row(size: int) -> pa.RecordBatch:
            ids = np.frombuffer(bytes(held[:size]), "<u4")
            values = [shard, block, block * block_ids, len(ids), pack_block(ids, bits), doc_ids, lengths]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["shard", "block", "start", "n_ids", "planes", "doc_ids", "doc_lengths"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

        for batch in batches:
            for first, _, texts in text_slices(batch):
                for place, encoded in enumerate(tokens.of(texts), first):
                    doc_ids.append(batch.column("doc_id")[place].as_py())
                    lengths.append(len(encoded) // 4 + 1)
                    held += encoded + end
                    while len(held) >= room:
                        yield row(room)
                        del held[:room]
                        block, doc_ids, lengths = block + 1, [], []
        if held:
            yield row(len(held))

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, BLOCKS)
        .write.option("compression", "none")
        .parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the shards whose blocks arrive in order; holds one block and one checksum."""
    waiting: deque[tuple[int | None, int]] = deque()
    done, crc, begun = 0, 0, 0
    shard = None
    for batch in batches:
        out: list[tuple] = []
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard, begun = row["shard"], 0
            waiting.extend(zip(row["doc_ids"], row["doc_lengths"], strict=True))
            ids = memoryview(unpack_block(row["planes"], row["n_ids"]).tobytes())
            while len(ids):
                doc_id, length = waiting[0]
                part = ids[: 4 * (length - done)]
                crc, done, ids = zlib.crc32(part, crc), done + len(part) // 4, ids[len(part) :]
                if done == length:
                    out.append((shard, doc_id, begun, length, crc))
                    waiting.popleft()
                    begun, done, crc = begun + length, 0, 0
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int32(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "doc_id", "begun", "n_tokens", "ids_crc32"]
        )


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document as the files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and the checksum runs over the ids as little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (  # one row per written partition
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("ids"))
        .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    )
    return (
        blocks.repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(_documents, "shard int, doc_id long, begun long, n_tokens long, ids_crc32 long")
        .join(shards, "shard")
        .select("doc_id", (F.col("base") + F.col("begun")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
