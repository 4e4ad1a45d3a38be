"""Documents packed into as few token sequences as possible.

Documents longer than a sequence are cut into full sequences and a first piece
that may be shorter. Full pieces need no packing. The others are dealt at
random into groups of bounded size, and each group is packed by a grouping
genetic algorithm:

* An individual is a packing. The first one is best fit by falling length,
  others start from disturbed orders.
* Crossover puts whole well-filled sequences of one parent into the other,
  takes out those that hold a document twice, and places the documents this
  set free again by best fit.
* Each group evolves on several islands, which are separate tasks. Between
  epochs the best packing of every island moves to the next one.

A group is done as soon as it needs no more sequences than its tokens fill.
Groups, islands and seeds depend only on the data, so a repeated task gives the
same packing.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from routeflow.llm import byte_bpe
from routeflow.session import scratch_dir

CAPACITY = 1024
GROUP_SIZE = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4

TEXTS_PER_CALL = 1000

Packing = list[list[int]]


def token_pieces(
    df: DataFrame, vocabulary: str, end_token: int, capacity: int = CAPACITY, keep_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``id_col, piece, start, length, ids_crc32``.

    Every document ends with ``end_token``, so a null or empty text is one
    piece of one token. ``keep_ids`` adds the token ids of the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(vocabulary)
        pack = lambda ids: np.array(ids, dtype="<u4").tobytes()
        known, end = {}, pack([end_token])

        def encoded(texts: pa.Array) -> Iterator[bytes]:
            for first in range(0, len(texts), TEXTS_PER_CALL):
                part = texts[first : first + TEXTS_PER_CALL].to_pylist()
                cut_up = [bpe.stretches(text) if text else [] for text in part]
                if len(known) > byte_bpe.MEMO_ENTRIES:
                    known.clear()
                bpe.learn([stretches or [] for stretches in cut_up], known)
                for text, stretches in zip(part, cut_up):
                    yield (pack(bpe.encode(text)) if stretches is None else b"".join(map(known.__getitem__, stretches))) + end

        for batch in batches:
            docs, numbers, starts, lengths, sums, kept = [], [], [], [], [], []
            for doc, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1))):
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    piece = ids[4 * a : 4 * b]
                    docs.append(doc), numbers.append(number), starts.append(a), lengths.append(b - a), sums.append(zlib.crc32(piece))
                    if keep_ids:
                        kept.append(np.frombuffer(piece, dtype=np.int32))
            columns = [pa.array(docs, batch.schema.field(0).type), pa.array(numbers, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return df.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(items: list[int], lengths: list[int], packing: Packing, capacity: int) -> Packing:
    """Put each item, in order, where it leaves the least space; the packing is changed.

    Open sequences are kept by free space, with one bit per amount that occurs,
    so the tightest place is the lowest set bit above the item's length.
    """
    by_space: dict[int, list[int]] = {}
    spaces = 0
    for i, group in enumerate(packing):
        if free := capacity - sum(lengths[x] for x in group):
            by_space.setdefault(free, []).append(i)
            spaces |= 1 << free
    for item in items:
        size = lengths[item]
        if fits := spaces >> size:
            free = size + (fits & -fits).bit_length() - 1
            places = by_space[free]
            i = places.pop()
            if not places:
                spaces ^= 1 << free
            packing[i].append(item)
        else:
            i, free = len(packing), capacity
            packing.append([item])
        if free := free - size:
            places = by_space.setdefault(free, [])
            places.append(i)
            spaces |= 1 << free
    return packing


def crossover(a: Packing, b: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """Full sequences of ``b`` put into ``a``; documents set free are placed again by best fit."""
    fill = lambda g: sum([lengths[x] for x in g])
    taken = [g for g in b if rng.random() < 0.6 and fill(g) == capacity] or rng.sample(b, max(1, len(b) // 3))
    inside = {x for g in taken for x in g}
    whole, free = [], []
    for g in a:
        if inside.isdisjoint(g):
            whole.append(g)
        else:
            free += [x for x in g if x not in inside]
    # The emptiest sequences are opened too, which gives best fit room to gain one.
    opened = max(1, len(a) // 50)
    whole.sort(key=fill, reverse=True)
    free += [x for g in whole[len(whole) - opened :] for x in g]
    child = [list(g) for g in taken + whole[: max(0, len(whole) - opened)]]
    return best_fit(sorted(free, key=lengths.__getitem__, reverse=True), lengths, child, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int, generations: int = GENERATIONS) -> Packing:
    """The best packing after some generations; ``lengths`` fall."""
    least = math.ceil(sum(lengths) / capacity)

    def weighed(p: Packing) -> tuple[int, int, Packing]:
        return len(p), -sum([sum([lengths[x] for x in g]) ** 2 for g in p]), p

    worth = lambda person: person[:2]
    people = [weighed(p) for p in elites or [best_fit(list(range(len(lengths))), lengths, [], capacity)]]
    rng = random.Random(seed)
    while min(people, key=worth)[0] > least and len(people) < POPULATION:
        order = sorted(range(len(lengths)), key=lambda x: -lengths[x] * rng.uniform(0.8, 1.0))
        people.append(weighed(best_fit(order, lengths, [], capacity)))
    for _ in range(generations):
        if min(people, key=worth)[0] <= least:
            break
        mother, father = rng.sample(people, 2)
        people.append(weighed(crossover(mother[2], father[2], lengths, capacity, rng)))
        people.remove(max(people, key=worth))
    return min(people, key=worth)[2]


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (rows unique by ``id_col, piece``).

    Pieces of one sequence follow each other from offset 0 without gaps. The
    pieces are read several times, so pass a stored table.
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity)
    full = full.withColumn("sequence_id", F.monotonically_increasing_id() * 2).withColumn("offset", F.lit(0).cast("long"))
    short = pieces.where(F.col("length") < capacity)
    groups = math.ceil(short.count() / GROUP_SIZE)
    if not groups:
        return full
    short = short.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    state = short.groupBy("_group").agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
    none = F.array().cast("array<array<array<int>>>")
    state = state.select("_group", "lengths", island, none.alias("elites"))
    fields = "_group long, lengths array<long>, island int, packing array<array<int>>"

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    seed = (row["_group"] * EPOCHS + number) * ISLANDS + row["island"]
                    row["packing"] = evolve(row["lengths"], row.pop("elites"), capacity, seed)
                    yield pa.RecordBatch.from_pylist([row], schema)

        kinds = [pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.list_(pa.int32()))]
        schema = pa.schema(list(zip(["_group", "lengths", "island", "packing"], kinds)))
        return run

    for number in range(EPOCHS):
        path = scratch_dir(spark, "packings")
        state.repartition(groups * ISLANDS, "_group", "island").mapInArrow(epoch(number), fields).write.parquet(path)
        evolved = spark.read.parquet(path)
        following = F.explode(F.array("island", ((F.col("island") + 1) % ISLANDS).cast("int"))).alias("island")
        state = (
            evolved.select("_group", "lengths", "packing", following)
            .groupBy("_group", "island")
            .agg(F.first("lengths").alias("lengths"), F.array_sort(F.collect_list("packing")).alias("elites"))
            .select("_group", "lengths", "island", "elites")
        )
    best = evolved.groupBy("_group").agg(F.min_by("packing", F.struct(F.size("packing"), "island")).alias("packing"))
    placed = best.select("_group", F.posexplode("packing").alias("_bin", "_items")).select(
        "_group", "_bin", F.posexplode("_items").alias("_place", "_rank")
    )
    ranked = short.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(F.desc("length"), id_col, "piece")) - 1)
    before = Window.partitionBy("_group", "_bin").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    packed = (
        ranked.join(placed, ["_group", "_rank"])
        .withColumn("sequence_id", (F.col("_group") * (1 << 20) + F.col("_bin")) * 2 + 1)
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )
    return full.unionByName(packed.select(full.columns))
