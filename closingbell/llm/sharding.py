"""Balanced shards that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.tables import stored

SHARDS = 8
PATIENCE = 6  # rounds without fewer unmet wishes after which propagation has settled: two of each kind
BUCKET_ROWS = 20_000


def preferred(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For every linked node the shard that holds most of its neighbours, and whether it holds all."""
    near = links.join(nodes.select(F.col("node").alias("b"), "shard"), "b").groupBy("a", "shard").agg(F.count("*").alias("near"))
    best = F.max(F.struct("near", F.negate("shard").alias("low"))).alias("best")
    return near.groupBy(F.col("a").alias("node")).agg(best, F.sum("near").alias("links")).select(
        "node", F.negate("best.low").alias("wish"), (F.col("best.near") == F.col("links")).alias("together"))


def quotas(held: dict[int, int], wishes: dict[tuple[int, int], int], shards: int, capacity: int) -> dict[tuple[int, int], float]:
    """The share of each shard-to-shard flow that may move: what flows back makes room, and so does
    the space left below ``capacity``."""
    allowed = {}
    for (source, target), count in wishes.items():
        back = wishes.get((target, source), 0)
        room = max(0, capacity - held.get(target, 0))
        wanted = sum(max(0, n - wishes.get((t, s), 0)) for (s, t), n in wishes.items() if t == target)
        allowed[source, target] = min(1.0, (min(count, back) + (room * max(0, count - back) / wanted if wanted else 0)) / count)
    return allowed


def numbered(nodes: DataFrame, rows: int) -> DataFrame:
    """Number the rows of each shard from 0, those with the least ``loose`` first, without sorting a shard in one task."""
    buckets = max(1, rows // BUCKET_ROWS)
    dealt = nodes.withColumn("bucket", F.pmod(F.xxhash64("node", "row"), F.lit(buckets)))
    key = ["shard", "loose", "bucket"]
    before = Window.partitionBy("shard").orderBy("loose", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy(*key).agg(F.count("*").alias("n")).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy(*key).orderBy("node", "row")) - 1
    return dealt.withColumn("within", within).join(first, key).withColumn("slot", F.col("first") + F.col("within")).drop("first", "within", "bucket")


def step(value: Column, bounds: list[int], results: list[int]) -> Column:
    """The result of the last bound that ``value`` reaches."""
    chosen = F.lit(results[0])
    for bound, result in zip(bounds, results):
        chosen = F.when(value >= bound, F.lit(result)).otherwise(chosen)
    return chosen


def balanced_shards(items: DataFrame, links: DataFrame, id_col: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Deal rows into shards whose row counts differ by one at most, keeping links inside shards.

    ``links`` has columns ``a`` and ``b`` of ids.  Balanced label propagation: rows start in a shard
    drawn by hash and then move, round by round, to the shard of most of their neighbours, as far as
    counterflow and free capacity allow.  Rows move to lower shards in one round, to higher ones in the
    next and half of them either way in a third, so that two neighbours do not swap places for ever.
    That goes on until every row is where it wishes to be or no round helps any more.  At last,
    shards that are too full pass on rows: first those without links, then those whose neighbours
    are elsewhere too.  A linked group larger than a shard is spread over several.

    Returns all columns of ``items`` with ``shard`` and ``slot``, which counts the rows of a shard
    from 0 without gaps.  Rows with a null or shared id are rows of their own; an empty table
    gives an empty result.
    """
    own = F.xxhash64(*items.columns)
    nodes = stored(items.select(F.col(id_col).alias("node"), own.alias("row"), F.struct(*items.columns).alias("item")), "shard-items")
    total = nodes.count()
    both = links.select("a", "b").where("a <> b")
    both = stored(both.union(both.select("b", "a")).distinct(), "shard-links")
    ids = stored(both.select(F.col("a").alias("node")).distinct().withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "linked-nodes")
    linked, capacity, turn, fewest, idle = ids.count(), total // shards, 0, None, 0
    placing = ids.withColumn("loose", F.lit(0))
    while linked:
        wished = stored(ids.join(preferred(ids, both), "node", "left"), "wishes")
        placing = wished.select("node", "shard", F.when(F.col("together") & (F.col("wish") == F.col("shard")), 0).otherwise(1).alias("loose"))
        either = (F.col("wish") != F.col("shard")) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        moves = (F.col("wish") < F.col("shard"), F.col("wish") > F.col("shard"), either)[turn % 3]
        counts = wished.groupBy("shard", "wish", moves.alias("moves")).count().collect()
        unmet = sum(row["count"] for row in counts if row["wish"] != row["shard"])
        fewest, idle = (unmet, 0) if fewest is None or unmet < fewest else (fewest, idle + 1)
        if not unmet or idle == PATIENCE:
            break
        held: dict[int, int] = {}
        for row in counts:
            held[row["shard"]] = held.get(row["shard"], 0) + row["count"]
        flows = {(row["shard"], row["wish"]): row["count"] for row in counts if row["moves"]}
        share = F.lit(0.0)
        for (source, target), part in quotas(held, flows, shards, capacity).items():
            share = F.when((F.col("shard") == source) & (F.col("wish") == target), F.lit(part)).otherwise(share)
        drawn = F.pmod(F.xxhash64("node", F.lit(-1 - turn)), F.lit(1_000_000)) / 1_000_000
        ids = wished.select("node", F.when(moves & (drawn < share), F.col("wish")).otherwise(F.col("shard")).cast("int").alias("shard"))
        turn += 1
    start = F.pmod(F.xxhash64("node", "row"), F.lit(shards)).cast("int")
    placed = nodes.join(placing, "node", "left").select("node", "row", "item", F.coalesce("loose", F.lit(2)).alias("loose"), F.coalesce("shard", start).alias("shard"))
    placed = stored(numbered(placed, total), "numbered-rows")
    held = {row["shard"]: row["count"] for row in placed.groupBy("shard").count().collect()}
    order = sorted(range(shards), key=lambda k: -held.get(k, 0))
    quota = {k: total // shards + (place < total % shards) for place, k in enumerate(order)}
    kept = {k: min(quota[k], held.get(k, 0)) for k in range(shards)}
    surplus = [0, *accumulate(held.get(k, 0) - kept[k] for k in range(shards))]
    space = [0, *accumulate(quota[k] - kept[k] for k in range(shards))]
    taking = [k for k in range(shards) if quota[k] > kept[k]] or [0]
    numbers = list(range(shards))
    limit = step(F.col("shard"), numbers, [kept[k] for k in numbers])
    moved = F.col("slot") - limit + step(F.col("shard"), numbers, surplus[:-1])
    target = step(moved, [space[k] for k in taking], taking)
    slot = moved + step(moved, [space[k] for k in taking], [kept[k] - space[k] for k in taking])
    stays = F.col("slot") < limit
    return placed.select("item.*", F.when(stays, F.col("shard")).otherwise(target).cast("int").alias("shard"), F.when(stays, F.col("slot")).otherwise(slot).cast("long").alias("slot"))


def document_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Shard documents by :func:`balanced_shards`, keeping equal texts together.

    Returns the id, ``size`` (bytes of the text and one more), ``text_crc32``, ``law`` (always
    ``rows``: row counts at most one apart), ``shard``, ``slot`` and ``grown_shard``, which is null.
    Null texts count as equal to nothing.
    """
    text = F.col(text_col).cast("string")
    items = stored(docs.select(
        F.col(id_col), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.struct(F.xxhash64(text), F.crc32(text.cast("binary")), F.octet_length(text))).alias("same"),
    ), "sized-documents")
    groups = items.where("same is not null").groupBy("same").agg(F.min(id_col).alias("a"), F.count("*").alias("n")).where("n > 1")
    links = items.join(groups, "same").select("a", F.col(id_col).alias("b"))
    return balanced_shards(items.drop("same"), links, id_col, shards).select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
