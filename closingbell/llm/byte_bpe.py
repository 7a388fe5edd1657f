"""Byte-level BPE: vectorised pre-tokenising, cached merging and decoding by retained offsets."""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

# The split pattern the ranks were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Code points with Unicode's White_Space property, as inclusive ranges.
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]

# Symbols: what a character is, given the one or two after it.
LETTER, NUMBER, OTHER, SPACE_WITHIN, SPACE_PREFIX, SPACE_LAST, SHORT_FORM, LONG_FORM = range(8)
FIRST = 8  # added to the symbol of a text's first character
# States: what the piece so far is, before the next character.
IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACE, AFTER_PREFIX, ONE_LEFT, TWO_LEFT, FRESH = range(8)

CHUNK_CHARS = 1 << 20
ROW_CHARS = 256
PIECES_AT_ONCE = 1 << 17
CACHED_PIECES = 500_000


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE_WITHIN or OTHER for every code point."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            classes[point] = LETTER if kind == "L" else NUMBER
    for low, high in WHITE_SPACE:
        classes[low : high + 1] = SPACE_WITHIN
    return classes


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """By symbol and state: the next state, and whether the character starts a piece."""
    follow, starts = np.zeros((16, 8), dtype=np.uint8), np.ones((16, 8), dtype=bool)
    for symbol, state, joined in (
        (LETTER, IN_LETTERS, [IN_LETTERS, AFTER_PREFIX, ONE_LEFT, TWO_LEFT]),
        (NUMBER, IN_NUMBER, [IN_NUMBER, AFTER_PREFIX]),
        (OTHER, IN_OTHER, [IN_OTHER, AFTER_PREFIX]),
        (SPACE_WITHIN, IN_SPACE, [IN_SPACE]),
        (SPACE_PREFIX, AFTER_PREFIX, []),
        (SPACE_LAST, FRESH, []),
        (SHORT_FORM, ONE_LEFT, [IN_OTHER, AFTER_PREFIX]),
        (LONG_FORM, TWO_LEFT, [IN_OTHER, AFTER_PREFIX]),
    ):
        follow[symbol] = state
        starts[symbol, joined] = False
    follow[LETTER, [ONE_LEFT, TWO_LEFT]] = FRESH, ONE_LEFT
    for apostrophe in (SHORT_FORM, LONG_FORM):
        follow[apostrophe, [IN_OTHER, AFTER_PREFIX]] = IN_OTHER
    follow[FIRST:] = follow[:FIRST, FRESH, None]
    return follow, starts


CLASSES = character_classes()
FOLLOW, STARTS = transitions()


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``first`` holds the positions where a text starts."""
    symbol = CLASSES[points]
    ends = np.zeros(len(points) + 2, dtype=bool)
    ends[first], ends[len(points) :] = True, True
    following = np.append(symbol[1:], SPACE_WITHIN)
    last = (symbol == SPACE_WITHIN) & (following != SPACE_WITHIN) & ~ends[1 : len(points) + 1]
    symbol[last] = np.where(points[last] == ord(" "), SPACE_PREFIX, SPACE_LAST)
    for k in np.flatnonzero(points == ord("'")).tolist():
        after = "".join(map(chr, points[k + 1 : k + 3].tolist()))
        if after[:1] in ("s", "t", "m", "d") and not ends[k + 1]:
            symbol[k] = SHORT_FORM
        elif after in ("re", "ve", "ll") and not ends[k + 1 : k + 3].any():
            symbol[k] = LONG_FORM
    symbol[first] += FIRST
    return symbol


def piece_starts(symbol: np.ndarray) -> np.ndarray:
    """Positions where a piece starts, by a scan over composed transition functions.

    The characters are laid out in rows.  Composing the transition functions of a row tells
    the state after it for every state before it; an associative scan over these functions
    gives each row's true first state, from which all rows are then followed at once.
    """
    rows = -(-len(symbol) // ROW_CHARS)
    grid = np.full(rows * ROW_CHARS, FIRST + OTHER, dtype=np.uint8)
    grid[: len(symbol)] = symbol
    grid = np.ascontiguousarray(grid.reshape(rows, ROW_CHARS).T)
    table = FOLLOW.ravel()
    composed = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in grid:
        composed = table[column[:, None] * np.intp(8) + composed]
    step = 1
    while step < rows:
        composed[step:] = np.take_along_axis(composed[step:], composed[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.concatenate([[FRESH], composed[:-1, FRESH]]).astype(np.intp)
    found = np.empty(grid.shape, dtype=bool)
    for k, column in enumerate(grid):
        at = column * np.intp(8) + state
        found[k] = STARTS.ravel()[at]
        state = table[at].astype(np.intp)
    found = found.T.ravel()[: len(symbol)]
    found[symbol >= FIRST] = True
    return np.flatnonzero(found)


def split_texts(texts: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Each text with the bounds of its pieces: the first start, every later start, and the end."""
    held: list[str] = []
    size = 0
    for k, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size < CHUNK_CHARS and k + 1 < len(texts):
            continue
        offsets = np.cumsum([0, *map(len, held)])
        starts = np.zeros(0, dtype=np.int64)
        if size:
            points = np.frombuffer("".join(held).encode("utf-32-le"), dtype=np.uint32)
            starts = piece_starts(symbols(points, offsets[:-1][np.diff(offsets) > 0]))
        cuts = np.searchsorted(starts, offsets)
        for one, base, a, b in zip(held, offsets.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            yield one, [*(starts[a:b] - base).tolist(), len(one)]
        held, size = [], 0


class Merger(dict):
    """Token ids by piece; a piece not seen before is merged and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = tuple(self._merge(piece))
        return ids


class Codec:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.pieces = Merger(ranks)
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.places = np.array([0, *accumulate(map(len, tokens[:-1]))], dtype=np.int64)
        self.content = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, texts: list[str]) -> Iterator[Iterator[list[int]]]:
        """For each text its token ids, in runs of bounded size."""
        for text, bounds in split_texts(texts):
            yield (
                list(chain.from_iterable(map(self.pieces.__getitem__, [
                    text[a:b] for a, b in zip(bounds[k : k + PIECES_AT_ONCE], bounds[k + 1 : k + 1 + PIECES_AT_ONCE])
                ])))
                for k in range(0, len(bounds) - 1, PIECES_AT_ONCE)
            )

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The first byte of each token in the text, and the text's length."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of ``ids``, each token copied to its offset."""
        source = np.repeat(self.places[ids] - offsets[:-1], np.diff(offsets))
        return self.content[source + np.arange(len(source))].tobytes()


def read_ranks(docs: DataFrame, rank_file: str) -> bytes:
    """The content of a rank file, by any path Spark can read; a vocabulary of a few megabytes."""
    return bytes(docs.sparkSession.read.format("binaryFile").load(rank_file).first()["content"])


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and byte offsets of every text.

    Returns the id, ``ids`` and ``offsets`` (the first byte of each token, then the text's
    length in bytes).  A null text counts as empty and gives no ids and the one offset 0.
    Rows are independent: repeated or null ids keep their rows; other columns are not read.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(docs, rank_file))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lines.value)
        for batch in batches:
            encoded = [np.fromiter(chain.from_iterable(runs), dtype=np.int32) for runs in codec.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encoded, pa.list_(pa.int32())), pa.array([codec.offsets(ids) for ids in encoded], pa.list_(pa.int64()))],
                names=["id", "ids", "offsets"],
            )

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("ids", ArrayType(IntegerType())), StructField("offsets", ArrayType(LongType()))])
    return docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).mapInArrow(scan, schema)


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes).  A null text counts as empty.  Rows are
    independent: repeated or null ids keep their rows; other columns are not read.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(docs, rank_file))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lines.value)
        decimals = [str(k) for k in range(len(codec.lengths))]
        for batch in batches:
            counts, written, decoded = [], [], []
            for runs in codec.encode(batch.column(1).to_pylist()):
                count, listing, content = 0, hashlib.sha256(), hashlib.sha256()
                for ids in runs:
                    listing.update(("," * bool(count) + ",".join(map(decimals.__getitem__, ids))).encode())
                    known = np.array(ids, dtype=np.int64)
                    content.update(codec.decode(known, codec.offsets(known)))
                    count += len(ids)
                counts.append(count)
                written.append(listing.hexdigest())
                decoded.append(content.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()),
    ])
    return docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).mapInArrow(scan, schema)
