"""Token files that answer questions without being unpacked to a list of tokens.

A file keeps the token ids of consecutive documents as a wavelet matrix: one
bit-plane per bit of an id, from the highest, each sorted stably by the bits
above. With counts of set bits per 64-bit word, a token at any place, the number
of times that a token occurs in a range, and all its places follow from a few
look-ups per plane.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.files import NewFile, open_file
from farebox.llm.tables import Steps, importable_on_workers, read_table
from farebox.llm.words import chunks, split_words

MAGIC = b"TOKENWM1"

#: A file is closed after the document that takes it to this many tokens.
FILE_TOKENS = 4_000_000

END_ID = 1

#: A character that hardly any text holds and that is a token of its own between spaces.
MARK = "\x01"

#: Texts are encoded in chunks of about this many bytes; each looks up every distinct word once.
ENCODED_BYTES = 2_000_000

#: Distinct words that a worker process remembers before it starts anew.
KNOWN_WORDS = 2_000_000


class Plane:
    """Bits packed into 64-bit words, with rank and select."""

    def __init__(self, words: np.ndarray, length: int):
        self.words = words
        self.ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = length - int(self.ones_before[-1])

    @staticmethod
    def pack(bits: np.ndarray) -> bytes:
        packed = np.packbits(bits, bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).tobytes()

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        padded = np.append(self.words, np.uint64(0))[at >> 6]
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[at >> 6] + np.bitwise_count(padded & below)

    def select(self, nth: np.ndarray, one: bool) -> np.ndarray:
        """The places of the nth (from 0) set bits, or of the nth unset ones."""
        before = self.ones_before if one else 64 * np.arange(len(self.ones_before)) - self.ones_before
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits((self.words[word] if one else ~self.words[word]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return 64 * word + np.argmax(np.cumsum(bits, axis=1) > (nth - before[word])[:, None], axis=1)


class TokenFile:
    """The documents of one token file: ``doc_ids`` (None where the id was null) and their tokens."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        start = len(MAGIC) + 4
        size = int.from_bytes(data[len(MAGIC) : start], "little")
        head = json.loads(data[start : start + size])
        ends = start + size + np.cumsum([0, *head["sections"]])
        if ends[-1] != len(data):
            raise ValueError("the token file has a wrong length")
        sections = [zstandard.ZstdDecompressor().decompress(data[a:b]) for a, b in zip(ends, ends[1:])]
        self.tokens = head["tokens"]
        self.known, ids, self.ends = np.frombuffer(sections[0], bool), np.frombuffer(sections[1], "<i8"), np.frombuffer(sections[2], "<i8")
        self.doc_ids = [int(i) if known else None for i, known in zip(ids, self.known)]
        self._planes = sections[3:]

    @staticmethod
    def build(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
        ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
        bits = max(1, int(ids.max(initial=0)).bit_length())
        sections = [
            np.array([i is not None for i in doc_ids], bool).tobytes(),
            np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
            np.cumsum([len(d) for d in documents]).astype("<i8").tobytes(),
        ]
        rest = ids
        for level in reversed(range(bits)):
            ones = (rest >> level) & 1 == 1
            sections.append(Plane.pack(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        compressor = zstandard.ZstdCompressor(level=1)  # planes of mixed bits hardly shrink at any level
        packed = [compressor.compress(s) for s in sections]
        head = json.dumps({"tokens": len(ids), "sections": [len(p) for p in packed]}).encode()
        return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *packed])

    @cached_property
    def planes(self) -> list[Plane]:
        return [Plane(np.frombuffer(p, "<u8"), self.tokens) for p in self._planes]

    def all(self) -> np.ndarray:
        """All tokens in order, unpacked from the lowest plane up."""
        small = len(self._planes) <= 16
        ids = np.zeros(self.tokens, np.uint16 if small else np.uint32)
        for level, plane in enumerate(reversed(self._planes)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.tokens, bitorder="little").view(bool)
            zeros = self.tokens - int(np.count_nonzero(ones))
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << level)
            ids = above
        return ids

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at some places."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane in self.planes:
            bit, ones = plane.bit(at), plane.rank(at)
            at = np.where(bit == 1, plane.zeros + ones, at - ones)
            ids = ids << np.uint32(1) | bit.astype(np.uint32)
        return ids

    def _narrow(self, token: int, begin: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        span = np.array([begin, end], np.int64)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(span)
            span = plane.zeros + ones if token >> level & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from place ``begin`` to before ``end``."""
        first, last = self._narrow(token, begin, self.tokens if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        at = np.arange(*self._narrow(token, 0, self.tokens))
        for level, plane in enumerate(reversed(self.planes)):
            one = bool(token >> level & 1)
            at = plane.select(at - plane.zeros if one else at, one) if len(at) else at
        return at


class Encoder:
    """Encodes whole texts, each distinct word once as long as it is remembered.

    This is for tokenizers that drop white space and merge within words only. Words are remembered by 64-bit hashes.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        #: Bytes of an id as the encoder gives it.
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known words, ascending, and the number of each.
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, f"<u{self.width}")
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode new words and return their numbers.

        Many words go into one text, with a mark between them; a word that holds the mark itself is encoded alone.
        """
        marked = np.array([MARK in word for word in words], bool)
        plain = [word for word, alone in zip(words, marked) if not alone]
        texts = [f" {MARK} ".join([*plain[i : i + 1_000], ""]) for i in range(0, len(plain), 1_000)]
        encode = self.tokenizer.encode_batch_fast
        ids = np.concatenate([self.ids[:0], *(np.array(e.ids, self.ids.dtype) for e in encode(texts, add_special_tokens=False))])
        marks = np.flatnonzero(ids == self.mark)
        odd = [e.ids for e in encode([word for word, alone in zip(words, marked) if alone], add_special_tokens=False)]
        sizes = np.concatenate([np.diff(marks, prepend=-1) - 1, np.array([len(found) for found in odd], np.int64)])
        numbers = np.empty(len(words), np.int64)
        numbers[np.argsort(marked, kind="stable")] = len(self.ends) - 1 + np.arange(len(words))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.delete(ids, marks), np.array([i for found in odd for i in found], self.ids.dtype)])
        return numbers

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin (with the end)."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = split_words(texts, fold=False)
        kinds, kind = np.unique(words.hashes, return_inverse=True)
        example = np.empty(len(kinds), np.int64)
        example[kind] = np.arange(len(kind))
        at = np.searchsorted(self.known, kinds)
        new = np.append(self.known, np.uint64(0))[at] != kinds
        new |= at == len(self.known)
        numbers = np.append(self.numbers, 0)[at]
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.begins[example[new]].tolist(), words.ends[example[new]].tolist())
            numbers[new] = self._learn([data[a:b].decode() for a, b in spans])
            self.known, self.numbers = np.insert(self.known, at[new], kinds[new]), np.insert(self.numbers, at[new], numbers[new])
        place = numbers[kind]
        begins, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends[words.starts]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """A worker process keeps its encoder, and the words it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
    return Encoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, with the end id; null texts count as empty.

    Ids are little-endian and unsigned, of 16 bits if the vocabulary allows it (``width`` says 2 bytes), else of 32.
    ``tokenizer`` is the path of a tokenizer file that the driver can read. It has to
    drop white space and merge within words only, as word_bpe_49k.json does.
    """
    importable_on_workers(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, last in chunks(batch.column(1), ENCODED_BYTES):
                ids, starts = encoder(batch.column(1).slice(first, last - first))
                ids = np.insert(ids, starts[1:], end_id)
                ends = (starts + np.arange(len(starts))) * encoder.width
                packed = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                widths = pa.array(np.full(last - first, encoder.width, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), packed.cast(pa.binary()), widths], ["doc_id", "ids", "width"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, "doc_id bigint, ids binary, width int")


def write_token_files(encoded: DataFrame, folder: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Plan the writing of ``encoded`` (doc_id, ids, width) as token files below ``folder``, in ascending order of doc_id.

    Returns ``path`` and ``tokens`` of each file; paths sort as their documents
    do. Null ids come first, and rows with equal ids are ordered by their tokens.
    """
    total = encoded.agg(F.sum(F.octet_length("ids") / F.col("width"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, doc_ids, documents, size = [], [], [], 0

        def close() -> None:
            path = f"{folder}/{TaskContext.get().partitionId():07d}-{len(done):04d}.tokens"
            file = NewFile(path)
            file.write(TokenFile.build(doc_ids, documents))
            file.finish()
            done.append((path, size))

        for batch in batches:
            for doc_id, ids, width in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids, f"<u{width}"))
                size += len(documents[-1])
                if size >= file_tokens:
                    close()
                    doc_ids, documents, size = [], [], 0
        if doc_ids:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "tokens"])

    in_order = encoded.repartitionByRange(int(total // file_tokens) + 1, "doc_id").sortWithinPartitions("doc_id", "ids")
    return in_order.mapInArrow(write, "path string, tokens bigint")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of some token files (path, tokens): doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all documents before, over all files. One number
    per file passes through the driver.
    """
    importable_on_workers(files.sparkSession)
    sizes = files.select("path", "tokens").orderBy("path").collect()
    starts = np.cumsum([0, *(row.tokens for row in sizes)]).tolist()
    placed = files.sparkSession.createDataFrame([(row.path, start) for row, start in zip(sizes, starts)], "path string, start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as stream:
                    file = TokenFile(stream.read())
                begins = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                ids = file.all().astype("<u4")
                sums = [zlib.crc32(ids[begin:end]) for begin, end in zip(begins.tolist(), file.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(start + begins), pa.array(file.ends - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.repartitionByRange(max(1, len(sizes)), "path").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the texts of ``docs`` to token files and list the documents that the files hold.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    steps = Steps(docs.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = steps.save(encode_texts(docs, tokenizer), "ids")
    written = steps.save(write_token_files(encoded, steps.path("files")), "written")
    steps.drop(encoded)
    return read_token_files(written)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the folder's ``documents``, read back."""
    return tokenized(read_table(spark, folder, "documents"))
