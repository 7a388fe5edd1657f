"""Binary token files: concatenated token ids with Elias-Fano encoded document boundaries.

Layout of a file, little-endian: the magic ``TOKENIDS``; the bytes per id (2 or 4), the number
of leading documents without an id and the smallest document id, as three 64-bit integers; the
Elias-Fano sequences of document ids (less the smallest) and of document ends; the token ids.
"""

from __future__ import annotations

import re
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closingbell.llm import elias_fano
from closingbell.llm.tables import stored
from closingbell.session import fresh_root

MAGIC = b"TOKENIDS"
HEADER = "<8sqqq"
FILE_TOKENS = 1 << 24
CACHED_WORDS = 500_000
PUNCTUATION = string.punctuation.encode()
# Byte-level vocabularies write a byte without a visible Latin-1 character as one from 256 on.
HIDDEN_BYTES = [k for k in range(256) if not (33 <= k <= 126 or 161 <= k <= 172 or k >= 174)]
BYTE_LETTERS = [chr(256 + HIDDEN_BYTES.index(k) if k in HIDDEN_BYTES else k) for k in range(256)]
END_ID = 1


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class WordEncoder(dict):
    """Packed token ids by word, for byte-level tokenizers that lower-case, drop white space and part
    letters from punctuation.

    Running text then costs a lookup a word.  A word not seen before is tokenised without the
    punctuation at its end, which is looked up by itself; words of letters go straight to the model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.kind = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if core != word and core[-1:].isalnum():
            ids = self[core] + self[word[len(core) :]]
        else:
            text = word.decode()
            plain = text if text.isascii() else self._tokenizer.normalizer.normalize_str(text)
            if plain.isalpha():
                letters = plain if plain.isascii() else "".join([BYTE_LETTERS[k] for k in plain.encode()])
                found = [token.id for token in self._model.tokenize(letters)]
            else:
                found = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = array(self.kind, found).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The token ids of a text as packed integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().lower().replace(b"\n", b" ").split(b" ")))


def worker_encoder(held: dict) -> WordEncoder:
    """The encoder for the tokenizer ``held["rules"]``, made on first use and kept in ``held``.

    A broadcast value lives as long as its Python worker, so later tasks there know the words of earlier ones.
    """
    if "encoder" not in held:
        held["encoder"] = WordEncoder(held["rules"])
    return held["encoder"]


def write_file(folder: str, kind: str, ids: list[int | None], encoded: list[bytes]) -> tuple[str, int]:
    """Write documents in their order; returns the new file's name and its number of tokens."""
    named = np.array([k for k in ids if k is not None], dtype=np.int64)
    least = int(named[0]) if len(named) else 0
    ends = np.cumsum([len(x) for x in encoded]) // np.dtype(kind).itemsize
    name = f"{uuid.uuid4().hex}.tokens"
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(struct.pack(HEADER, MAGIC, np.dtype(kind).itemsize, len(ids) - len(named), least))
        for sequence in (named - least, ends):
            out.write(elias_fano.encode(sequence))
        for one in encoded:
            out.write(one)
    return name, int(ends[-1])


class TokenFile:
    """Read access to one file; ``document(k)`` reads the ids of a single document."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        with system.open_input_stream(f"{path}/{name}") as source:
            content = source.read()
        magic, width, self.unnamed, self.least = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        at = struct.calcsize(HEADER)
        self.names = elias_fano.Sequence(content[at:])
        at += self.names.size
        self.ends = elias_fano.Sequence(content[at:])
        self.tokens = np.frombuffer(content, f"<u{width}", offset=at + self.ends.size)

    def ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self.names.values().astype(np.int64) + self.least).tolist()

    def document(self, k: int) -> np.ndarray:
        return self.tokens[self.ends.select(k - 1) if k else 0 : self.ends.select(k)]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Tokenise every text and write token files to ``folder`` in ascending order of the ids.

    Each document ends with ``end_id``; a null text has only that.  Rows without an id come
    first, rows that share an id stay separate documents, and an empty table writes no file.
    Returns the manifest: ``part``, ``place``, ``file``, ``n_docs`` and ``n_tokens``; sorted by
    part and place, the files follow one another.  A task that runs twice writes files under
    other names, and the manifest lists those of one run only.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"rules": bytes(spark.read.format("binaryFile").load(tokenizer_file).first()["content"]).decode()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = worker_encoder(shared.value), 0
        end = array(encoder.kind, [end_id]).tobytes()
        part, ids, encoded, size = 0, [], [], 0

        def flush() -> pa.RecordBatch:
            name, tokens = write_file(folder, encoder.kind, ids, encoded)
            return pa.RecordBatch.from_pylist([{"part": part, "place": place, "file": name, "n_docs": len(ids), "n_tokens": tokens}])

        for batch in batches:
            for key, text, partition in zip(*(column.to_pylist() for column in batch.columns)):
                part = partition
                ids.append(key)
                encoded.append(encoder.encode(text) + end)
                size += len(encoded[-1])
                if size >= FILE_TOKENS * len(end):
                    yield flush()
                    ids, encoded, size, place = [], [], 0, place + 1
        if ids:
            yield flush()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    written = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(scan, "part long, place long, file string, n_docs long, n_tokens long")
    return stored(written, "token-manifest")


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit little-endian integers)."""
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(folder, name)
                ends = file.ends.values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(file.tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.ids(), pa.int64()), pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    spread = placed.select("file", "start").repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(scan, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and describe each document from them."""
    folder = fresh_root(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder, id_col, text_col), folder, id_col)
