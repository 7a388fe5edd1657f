"""Phrases whose words stand together more often than apart, found by dynamic itemset counting."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.tables import discard, stored
from closingbell.llm.words import LOWER, mixed

MAX_WORDS = 4
MIN_COUNT = 30
NESTED_PERCENT = 80
TOP = 2000
RANKED_PARTS = 64
SHARDS = 2
SLOTS = 1 << 25  # bytes of the table that tells when a phrase became frequent, whatever the corpus size
NEVER = 255
CHUNK_BYTES = 4 << 20
NO_WORD = ""  # the phrase under which all words of a language are counted

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))
CODES, WEIGHTS = (np.random.default_rng(seed).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1) for seed, size in ((3, 256), (5, 1 << 16)))
COUNTS = "lang string, phrase string, words int, since int, n long"


class Since:
    """For every slot, the first scan from which a phrase with that slot is frequent; sent out compressed."""

    def __init__(self):
        self.scans = np.full(SLOTS, NEVER, dtype=np.uint8)

    def __getstate__(self) -> bytes:
        return pa.compress(self.scans, codec="zstd", asbytes=True)

    def __setstate__(self, packed: bytes) -> None:
        self.scans = np.frombuffer(pa.decompress(packed, SLOTS, codec="zstd"), dtype=np.uint8)


def counted_from(shifts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from 0 on, shifted by run: the first ``lengths[0]`` of them by ``shifts[0]``, and so on.

    There is one for every byte of the phrases of a text, so they are small integers, added in place.
    """
    numbers = np.repeat(shifts.astype(np.int32), lengths)
    numbers += np.arange(len(numbers), dtype=np.int32)
    return numbers


class Words:
    """The words of a text: their bytes with one space behind each, where they lie, their hashes and pieces."""

    def __init__(self, text: np.ndarray):
        content = np.append(LOWER[text], np.uint8(32))
        inside = np.concatenate([[False], IN_WORD[content]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        kept = inside[1:] | inside[:-1]
        self.content = np.where(inside[1:], content, np.uint8(32))[kept]
        spans = stops - starts + 1
        self.stops = np.cumsum(spans) - 1
        self.starts = self.stops - spans + 1
        place = counted_from(-self.starts, spans)
        place &= 0xFFFF
        parts = CODES[self.content]
        parts *= WEIGHTS[place]
        self.hashes = np.add.reduceat(parts, self.starts) if len(starts) else np.zeros(0, np.uint64)
        self.piece = np.cumsum(ENDS_PIECE[content])[starts]

    def phrases(self, first: np.ndarray, words: int) -> pa.StringArray:
        """The phrases of so many words from each word in ``first`` on."""
        starts, lengths = self.starts[first], self.stops[first + words - 1] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        where = counted_from(starts - offsets[:-1], lengths)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.content[where]))


def longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on by one word."""
    return mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + following)


def slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(SLOTS - 1), (hashes >> np.uint64(32)) & np.uint64(SLOTS - 1)


def chunks(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The texts one after another, cut only where a piece ends."""
    content = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    ends, start = np.append(np.flatnonzero(ENDS_PIECE[content]), len(content)), 0
    while start < len(content):
        near = int(np.searchsorted(ends, start + CHUNK_BYTES, "right")) - 1
        stop = int(ends[near] if near >= 0 and ends[near] > start else ends[near + 1])
        yield content[start:stop]
        start = stop


def language_code(lang: str) -> np.uint64:
    return np.uint64(zlib.crc32(lang.encode()) * 0x9E3779B1)


def active_phrases(text: np.ndarray, lang: str, frequent: np.ndarray, scan: int, shards: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """The occurrences of all phrases that this scan counts, by number of words: phrase, words and first scan.

    A phrase is counted from the scan after both phrases of one word less in it became frequent,
    for one cycle of the shards; single words are counted in the first cycle.
    """
    words = Words(text)
    count = len(words.hashes)
    hashes, since = mixed(words.hashes ^ language_code(lang)), np.zeros(count, dtype=np.int32)
    for size in range(1, MAX_WORDS + 1):
        if size > 1:
            low, high = slots(hashes)
            born = np.maximum(frequent[low], frequent[high]).astype(np.int32)
            since = np.maximum(born[:-1], born[1:])
            since[words.piece[: len(since)] != words.piece[size - 1 :]] = NEVER
            hashes = longer(hashes[:-1], words.hashes[size - 1 :])
        first = np.flatnonzero((since <= scan) & (since > scan - shards))
        if len(first):
            yield words.phrases(first, size), size, since[first]
        if len(since) < 2:
            return


def counted(docs: DataFrame, frequent, scan: int, shards: int) -> DataFrame:
    """Counts of all phrases active in this scan, one row for each chunk of text they occur in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value.scans
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for lang in pc.unique(batch.column(0)).to_pylist():
                for text in chunks(texts.filter(pc.equal(batch.column(0), lang)).to_pylist()):
                    for phrases, size, since in active_phrases(text, lang, table, scan, shards):
                        coded = phrases.dictionary_encode()
                        codes = coded.indices.to_numpy()
                        first = np.zeros(len(coded.dictionary), dtype=np.int32)
                        first[codes] = since
                        found, n = len(first), np.bincount(codes)
                        columns = [coded.dictionary, np.full(found, size, np.int32), first, n]
                        if size == 1:
                            columns = [pa.concat_arrays([columns[0], pa.array([NO_WORD])]), np.append(columns[1], 0), np.append(first, 0), np.append(n, len(codes))]
                        columns = [pa.array([lang] * len(columns[0])), *columns]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, KINDS)], names=NAMES)

    return docs.mapInArrow(count, COUNTS)


KINDS = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
NAMES = ["lang", "phrase", "words", "since", "n"]


def phrase_slots(phrases: DataFrame) -> DataFrame:
    """The table slots of phrases, counted from 1."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            langs = pc.dictionary_encode(batch.column(0))
            codes = np.array([language_code(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)[langs.indices.to_numpy()]
            words = Words(np.frombuffer("\n".join(batch.column(1).to_pylist()).encode(), dtype=np.uint8))
            sizes = batch.column(2).to_numpy()
            first = np.cumsum(sizes) - sizes
            hashes = mixed(words.hashes[first] ^ codes)
            for k in range(1, int(sizes.max())):
                more = np.flatnonzero(sizes > k)
                hashes[more] = longer(hashes[more], words.hashes[first[more] + k])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slots(hashes)).astype(np.int64) + 1)], names=["slot"])

    return phrases.select("lang", "phrase", "words").mapInArrow(locate, "slot long")


def mark_frequent(frequent: Since, phrases: DataFrame, scan: int) -> bool:
    """Note in the table which phrases are frequent from ``scan`` on; whether any is new.

    The driver gets one bit a slot, so its share does not grow with the corpus.
    """
    bits = phrase_slots(phrases).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    new = False
    for row in bits.toLocalIterator():
        packed = np.frombuffer(row.bits, dtype=np.uint8)
        start = (row.bucket - 1) * len(packed) * 8
        part = frequent.scans[start : start + len(packed) * 8]
        fresh = np.unpackbits(packed, bitorder="little")[: len(part)].astype(bool) & (part == NEVER)
        part[fresh] = scan
        new |= bool(fresh.any())
    return new


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of up to four words that occurs ``min_count`` times.

    ``docs`` has the columns ``lang``, ``text`` and ``shard`` (0 to ``shards`` - 1).  The shards are
    scanned in turn.  As soon as both parts of a longer phrase have reached ``min_count``, it is
    counted too, from the next scan on until every shard was scanned once; so short phrases are
    still being counted when longer ones begin, and the counts are exact.  When a phrase became
    frequent is kept in a table of fixed size under its hash.  A clash there only makes a
    phrase counted early that would not have to be.
    """
    spark: SparkSession = docs.sparkSession
    frequent, state, scan, last = Since(), spark.createDataFrame([], COUNTS), 0, 0
    while scan < last + shards:
        table = spark.sparkContext.broadcast(frequent)
        found = counted(docs.where(F.col("shard") == scan % shards).select("lang", "text"), table, scan, shards)
        sums = state.unionByName(found).groupBy("lang", "phrase", "words").agg(F.min("since").alias("since"), F.sum("n").alias("n"))
        open_yet = F.col("since") + shards - 1 > scan
        before, state = state, stored(sums.where(open_yet | (F.col("n") >= min_count)).select(*NAMES), "phrases")
        discard(spark, before)
        scan += 1
        if mark_frequent(frequent, state.where((F.col("n") >= min_count) & F.col("words").between(1, MAX_WORDS - 1)), scan):
            last = scan
        table.destroy()
    return state.where(F.col("n") >= min_count).drop("since")


def cuts(phrase: DataFrame) -> DataFrame:
    """Every way to cut a phrase in two, with the words before the cut as ``k``."""
    parts = F.split("phrase", " ")
    return phrase.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "head": F.array_join(F.slice(parts, 1, F.col("k")), " "),
        "tail": F.array_join(F.slice(parts, F.col("k") + 1, F.col("words")), " "),
    })


def inner_phrases(phrase: DataFrame) -> DataFrame:
    """Every shorter phrase of two words or more inside a phrase, with the greatest count of one around it."""
    parts = F.split("phrase", " ")
    inner = phrase.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", F.array_join(F.slice(parts, F.col("start"), F.col("size")), " ").alias("phrase"), F.col("n").alias("around"))
    return inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))


def collocations(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    min_count: int = MIN_COUNT, top: int = TOP, shards: int = SHARDS,
) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and into words at
    spaces and tabs; phrases do not cross pieces.  A phrase that occurs ``a`` times scores
    ``floor(2000000 * a / (l + r))`` where its two parts occur ``l`` and ``r`` times, at the cut with
    the lowest score (the first of equal ones).  Phrases inside a longer one that occurs at
    least 80 % as often are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score`` for the first ``top`` phrases of each language, by
    score, count and phrase.

    A null text is empty and a null language is ``und``; null or repeated ids do no harm; an empty
    table gives no rows.
    """
    shard = F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).alias("shard")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), shard)
    counts = frequent_phrases(texts, min_count, shards)
    found = counts.where("words > 1")
    part = counts.where("words between 1 and 3")
    exact = "decimal(38,0)"
    halves = cuts(found).join(part.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        part.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]
    )
    scored = halves.withColumn("score", F.expr(f"cast(n as {exact}) * 2000000 div (l + r)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", F.col("n").alias("a"))).alias("cut")).select("lang", "phrase", "cut.*")
    kept = lowest.join(inner_phrases(found), ["lang", "phrase"], "left").where(
        F.expr(f"around is null or cast(around as {exact}) * 100 < cast(a as {exact}) * {NESTED_PERCENT}")
    )
    # Ranked in parts first, so that the last step gets a bounded number of rows for a language.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (["lang", part_of], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
