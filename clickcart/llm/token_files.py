"""Token ids of a corpus in files that give quick access to single documents.

A file holds a run of documents in ascending ``doc_id`` order::

    magic, bytes per id, dictionary length, dictionary hash, dictionary
    one Zstandard frame per document, compressed with the dictionary
    index: doc_id, frame position and token count of each document
    index position, number of documents, magic

The dictionary is trained on serialized id arrays, so that short documents compress
well on their own. Its hash in the header is checked on reading.

Texts are encoded piece by piece. The tokenizer never joins what lies before and after
the start of a white-space run, so a text is cut there and each distinct piece is
encoded once per Python worker; the most common ones are encoded in advance.

Defined results: null and empty texts give the end id alone; texts that spell out one
of the tokenizer's special tokens are encoded whole; repeated document ids keep all
their rows.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.llm.archives import train_dictionary
from clickcart.llm.files import new_file, open_file
from clickcart.llm.words import Texts, slices
from clickcart.session import materialize, new_output_dir, ship_package

END_ID = 2
MAGIC = b"TOKZ"
SAMPLE_TEXTS = 8_000  # for the encoded pieces that all tasks share; results don't depend on them
DICTIONARY_TEXTS = 400
MOST_PIECES = 1_500_000  # a worker forgets its own pieces beyond this number
SLICE_BYTES = 2 << 20
LEVEL = 3

_HEAD = struct.Struct("<4sBI16s")
_TAIL = struct.Struct("<QQ4s")
_INDEX = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("tokens", "<u8")])

_BLANK = bytes(int(b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256))
_VISIBLE = bytes(int(0x21 <= b <= 0x7E) for b in range(256))
_LETTER = bytes(int(65 <= b <= 90 or 97 <= b <= 122) for b in range(256))
_MARK = bytes(int(0x21 <= b <= 0x7E and not chr(b).isalnum() and chr(b) != "'") for b in range(256))
_PLAIN = re.compile(r" ?\S+")
_JOINED = 100  # pieces encoded as one text


class Encoder:
    """Encodes texts with a tokenizer file, each distinct piece once."""

    def __init__(self, tokenizer: str, pieces: list[str] | None = None):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.hashes, self.starts, self.tokens = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.order = np.zeros(0, np.int64)

    def restore(self, shared: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> None:
        self.hashes, self.order, self.starts, self.tokens = shared

    def _ids(self, texts: list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.uint32) for e in encoded] or [np.zeros(0, np.uint32)])

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, one after the other, and the number of ids of each.

        A line feed is a token of its own next to pieces without white space inside, so
        many of those are encoded as one text with line feeds between them.
        """
        plain = np.array([len(self.line) == 1 and _PLAIN.fullmatch(t) is not None for t in texts], dtype=bool)
        first = np.flatnonzero(plain)
        joined = self._ids(["\n".join([texts[k] for k in first[at:at + _JOINED]]) + "\n"
                            for at in range(0, len(first), _JOINED)])
        line = joined == np.uint32(self.line[0])
        counts = np.zeros(len(texts), dtype=np.int64)
        counts[first] = np.diff(np.flatnonzero(line), prepend=-1) - 1
        rest = [self.tokenizer.encode(texts[k], add_special_tokens=False).ids for k in np.flatnonzero(~plain)]
        counts[~plain] = [len(ids) for ids in rest]
        out = np.empty(counts.sum(), dtype=np.uint32)
        own = np.repeat(plain, counts)
        out[own], out[~own] = joined[~line], [i for ids in rest for i in ids]
        return out, counts

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, counts = self.pieces([p.decode("utf-8") for p in pieces])
        number = len(self.starts) - 1 + np.arange(len(pieces))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.tokens = np.concatenate([self.tokens, ids])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.order = np.insert(self.hashes, at, hashes), np.insert(self.order, at, number)

    @staticmethod
    def cut(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all pieces, and each text's first piece.

        Cuts lie before white space that follows a visible ASCII or accented Latin
        character, and before an ASCII mark that follows an ASCII letter.
        """
        size = len(texts.bytes)
        begin = np.zeros(size, dtype=bool)
        if size > 1:
            raw = np.frombuffer(texts.bytes, np.uint8)
            solid = texts.where(_VISIBLE).copy()
            solid[1:] |= raw[:-1] == 0xC3
            begin[1:] = (texts.where(_BLANK)[1:] & solid[:-1]) | (texts.where(_MARK)[1:] & texts.where(_LETTER)[:-1])
        begin[texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]] = True
        starts = np.flatnonzero(begin)
        return starts, np.append(starts[1:], size), np.searchsorted(starts, texts.offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where each text's begin."""
        starts, ends, firsts = self.cut(texts)
        values, first, number = np.unique(texts.span_hash(texts.prefix_hash(), starts, ends),
                                          return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, values), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != values) if len(self.hashes) else np.arange(len(values))
        if len(new):
            self._learn(values[new], [texts.bytes[starts[k]:ends[k]] for k in first[new]])
        piece = self.order[np.searchsorted(self.hashes, values)][number]
        counts = self.starts[piece + 1] - self.starts[piece]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self.tokens[np.arange(total[-1]) + np.repeat(self.starts[piece] - total[:-1], counts)]
        return ids, total[firsts]

    def documents(self, texts: Texts) -> Iterator[np.ndarray]:
        """The ids of each text with the end id."""
        ids, begins = self.encode(texts)
        special = any(s in texts.bytes for s in self.special)
        for n in range(len(texts)):
            own = ids[begins[n]:begins[n + 1]]
            if special and any(s in (raw := texts.bytes[texts.offsets[n]:texts.offsets[n + 1]]) for s in self.special):
                own = np.array(self.tokenizer.encode(raw.decode("utf-8"), add_special_tokens=False).ids, np.uint32)
            yield np.append(own, np.uint32(END_ID))


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that it knows their pieces."""
    return Encoder(tokenizer)


class TokenFileWriter:
    """Writes one file; documents must come in ascending order."""

    def __init__(self, stream, dictionary: bytes, width: int):
        self.stream, self.width, self.index = stream, width, []
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        head = _HEAD.pack(MAGIC, width, len(dictionary), hashlib.sha256(dictionary).digest()[:16]) + dictionary
        self.stream.write(head)
        self.at = len(head)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        frame = self.compressor.compress(ids.astype(f"<u{self.width}").tobytes())
        self.index.append((doc_id, self.at, len(ids)))
        self.stream.write(frame)
        self.at += len(frame)

    def close(self) -> None:
        self.stream.write(np.array(self.index, dtype=_INDEX).tobytes())
        self.stream.write(_TAIL.pack(self.at, len(self.index), MAGIC))
        self.stream.close()


class TokenFile:
    """Reads single documents, or all of them in order, from a file opened for random access."""

    def __init__(self, stream):
        self.stream = stream
        magic, self.width, length, digest = _HEAD.unpack(stream.read(_HEAD.size))
        dictionary = stream.read(length)
        stream.seek(stream.size() - _TAIL.size)
        self.end, count, tail = _TAIL.unpack(stream.read(_TAIL.size))
        if magic != MAGIC or tail != MAGIC or hashlib.sha256(dictionary).digest()[:16] != digest:
            raise ValueError("not a whole token file, or one with another dictionary")
        stream.seek(self.end)
        self.index = np.frombuffer(stream.read(count * _INDEX.itemsize), dtype=_INDEX)
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompressor = zstandard.ZstdDecompressor(dict_data=trained)

    def document(self, number: int) -> np.ndarray:
        """Token ids of the document at this place in the index."""
        start = int(self.index["at"][number])
        stop = int(self.index["at"][number + 1]) if number + 1 < len(self.index) else self.end
        self.stream.seek(start)
        ids = np.frombuffer(self.decompressor.decompress(self.stream.read(stop - start)), f"<u{self.width}")
        if len(ids) != self.index["tokens"][number]:
            raise ValueError(f"document {self.index['doc_id'][number]} has another number of tokens than its index says")
        return ids.astype("<u4")


def _common_pieces(sample: DataFrame, tokenizer: str):
    """Encoded pieces that occur twice or more in a bounded sample of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            texts = Texts(batch.column("text"))
            starts, ends, _ = Encoder.cut(texts)
            values, first, counts = np.unique(texts.span_hash(texts.prefix_hash(), starts, ends),
                                              return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array([texts.bytes[starts[k]:ends[k]].decode() for k in first]),
                 pa.array(counts)], names=["hash", "piece", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            ids = [e.ids for e in encoder.tokenizer.encode_batch_fast(
                batch.column("piece").to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["hash", "ids"])

    common = (sample.mapInArrow(count, "hash long, piece string, n long")
              .groupBy("hash").agg(F.first("piece").alias("piece"), F.sum("n").alias("n")).where("n > 1"))
    found = common.select("hash", "piece").mapInArrow(encode, "hash long, ids array<int>").toArrow()
    ids = found.column("ids").combine_chunks()
    lengths = np.asarray(pc.list_value_length(ids), dtype=np.int64)
    hashes = found.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return (hashes[order], order, np.concatenate(([0], np.cumsum(lengths))),
            np.asarray(ids.flatten(), dtype=np.uint32))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into files in ``folder``; returns one row per file, with ``path``,
    ``first_doc`` and ``tokens``."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    share = min(1.0, SAMPLE_TEXTS / max(docs.count(), 1))
    sample = docs.where("text IS NOT NULL").sample(share, seed=1)
    shared = _common_pieces(sample, tokenizer)
    encoder = Encoder(tokenizer)
    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
    encoder.restore(shared)
    texts = [r.text[:4096] for r in sample.limit(DICTIONARY_TEXTS).toLocalIterator()]  # for the dictionary only
    dictionary = train_dictionary([ids.astype(f"<u{width}").tobytes()
                                   for ids in encoder.documents(Texts(pa.array(texts, pa.string())))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, tokens = None, None, 0
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            if writer is None:
                encoder = _worker_encoder(tokenizer)
                stream, path = new_file(folder, ".tokens")
                writer = TokenFileWriter(stream, dictionary, width)
            if not len(encoder.hashes) or len(encoder.hashes) > MOST_PIECES:
                encoder.restore(shared)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.documents(Texts(batch.column("text")))):
                writer.add(doc_id, ids)
                tokens += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([writer.index[0][0]]), pa.array([tokens])],
                names=["path", "first_doc", "tokens"])

    # One run of ids for each task, and so for each file.
    ordered = docs.where(F.col("doc_id").isNotNull()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "path string, first_doc long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` from the files."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with open_file(path) as stream:
                    file = TokenFile(stream)
                    sums = [zlib.crc32(file.document(n)) for n in range(len(file.index))]
                counts = file.index["tokens"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.index["doc_id"]), pa.array(before + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so this order needs no more than one task.
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    spread = placed.repartition(max(1, min(files.count(), 10_000)), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in the work folder and read them back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(materialize(write_token_files(docs, new_output_dir(spark, "tokens"), path)))
