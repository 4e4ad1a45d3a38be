"""Documents whose sets of word n-grams are nearly the same, found exactly.

All n-grams have one global order, that of their 64-bit hashes. The order is
cut into fragments, and documents are compared fragment by fragment:

1. Two sets that reach the threshold differ in at most D n-grams, a number
   known from their sizes. Cut into more than D fragments, at least one
   fragment is the same in both. Equal fragments are found by grouping on their
   hash. N-grams that very many documents hold are left out where a set has
   enough others, so that a widespread passage brings no documents together.
2. In each group of equal fragments, the member with most equal fragments is
   the hub. Every member is compared with its hubs only: overlaps are counted
   separately in coarse fragments of the order and added up per pair.
3. Two members of a hub that are not both linked with it can still be linked
   with each other. Their difference is that of their differences from the hub,
   so they must share one of the first of these, and only such pairs are compared,
   unless other hubs connect them already.

Groups of near copies thus cost about one comparison per member, not one per
pair, while no link between different texts is lost to the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from routeflow.llm.components import connected_components
from routeflow.llm.words import find_words, hash_words, mix, text_slices
from routeflow.session import stored

WORDS = 5
PERCENT = 80
LEVEL_GROWTH = 1.5
ATTEMPTS = 3
COUNT_FRAGMENTS = 4
COUNTER_BITS = 20
COUNTER_BLOCK = 1 << 12
RARE_SHARE = 0.6
ROWS_PER_BATCH = 1 << 18
HEAVY_SETS = 1000
HUB_ROUNDS = 6


def ngram_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text.

    A-Z count as a-z. A text of fewer words than ``words`` has its whole
    sequence as its only n-gram; one without words has none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for first, data, bounds in text_slices(texts):
        starts, ends, at = find_words(data, bounds)
        hashes = hash_words(data, starts, ends, lower=True)
        count = max(len(hashes) - words + 1, 0)
        grams = np.full(count, words, dtype=np.uint64)
        for k in range(words):
            grams += hashes[k : k + count] * factors[k]
        grams = mix(grams)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if b - a >= words:
                yield first + i, np.unique(grams[a : b - words + 1])
            elif b > a:
                yield first + i, mix(np.array([(hashes[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield first + i, np.zeros(0, dtype=np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit identity of a set; 0 only for the empty set."""
    return int(mix(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(1)).view(np.int64)[0]) if len(grams) else 0


class Levels:
    """Size classes of sets, and how many fragments each class is cut into.

    Two sets can only be linked if their sizes are close. A set takes part in
    its own class and, if it can be linked with a set there, in the next one,
    so that linked sets always meet in one class.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.low = [1]
        while self.low[-1] < 1 << 40:
            self.low.append(math.ceil(self.low[-1] * LEVEL_GROWTH) + 1)

    def of(self, size: int) -> list[int]:
        own = int(np.searchsorted(self.low, size, side="right")) - 1
        return [own, own + 1] if 100 * size >= self.percent * self.low[own + 1] else [own]

    @lru_cache(maxsize=None)
    def cut(self, level: int) -> tuple[np.ndarray, int]:
        """Inner borders of the fragments, and how many of these may be empty.

        Equal fragments only help if they hold something. There is one fragment
        more than sets can differ in, plus as many as are usually empty. No
        fragments at all: only equal sets can be linked.
        """
        differ = 2 * (self.low[level + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        if not differ:
            return np.zeros(0, dtype=np.uint64), -1
        spare = 0
        for _ in range(20):
            n = differ + 1 + spare
            empty = n * math.exp(-RARE_SHARE * self.low[level] / n)
            spare = math.ceil(empty + math.sqrt(empty))
        n = differ + 1 + spare
        return np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64), spare


def fragment_hashes(grams: np.ndarray, levels: Levels, common: np.ndarray) -> np.ndarray:
    """Hashes such that two linked, different sets have at least one in common.

    The first attempt cuts only the n-grams that are not ``common``, in which
    linked sets differ no more than in all. If too many fragments are empty, the
    whole set is also cut, in another order; both sets of a pair that could be
    missed do so. The last order counts empty fragments too, which leaves no gap.
    """
    rare = grams[~common[counter_of(grams)]]
    found = []
    for level in levels.of(len(grams)):
        borders, spare = levels.cut(level)
        if spare < 0:
            continue
        for attempt in range(ATTEMPTS):
            ordered = np.sort(mix(grams + np.uint64(attempt))) if attempt else rare
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(ordered ^ np.uint64(0x2545F4914F6CDD1D)))])
            ends = np.concatenate([[0], np.searchsorted(ordered, borders), [len(ordered)]])
            place = np.arange(len(ends) - 1, dtype=np.uint64) + np.uint64((level << 48) + (attempt << 40))
            hashes = mix(sums[ends[1:]] - sums[ends[:-1]] + mix(place))
            filled = ends[1:] > ends[:-1]
            enough = len(filled) - int(filled.sum()) <= spare
            found.append(hashes if attempt == ATTEMPTS - 1 and not enough else hashes[filled])
            if enough:
                break
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _set_table(docs: DataFrame, words: int) -> DataFrame:
    """``id, k, n``: each document's set identity and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_key(g), len(g)) for _, g in ngram_sets(batch.column(1), words)]
            keys, sizes = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], names=["id", "k", "n"])

    return docs.mapInArrow(run, "id long, k long, n long")


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def common_counters(docs: DataFrame, words: int) -> np.ndarray:
    """Which counters hold n-grams of very many documents, as booleans.

    All n-grams of all documents are counted in a fixed number of counters, so
    that the result has the same small size for any input. A counter is common
    at twice the mean and some more. The choice affects the speed of the join,
    never its result.
    """
    schema = "block int, counts array<long>"

    def rows(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        blocks = counts.reshape(-1, COUNTER_BLOCK)
        filled = np.flatnonzero(blocks.any(axis=1))
        if len(filled):
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(list(blocks[filled]), pa.list_(pa.int64()))], names=["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for _, grams in ngram_sets(batch.column(1), words):
                np.add.at(counts, counter_of(grams), 1)
        yield from rows(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(((1 << COUNTER_BITS) // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[block] += part.values.to_numpy()
        yield from rows(counts)

    total = np.zeros(((1 << COUNTER_BITS) // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
    for row in docs.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow().to_batches():
        for block, part in zip(row.column(0).to_pylist(), row.column(1)):
            total[block] = part.values.to_numpy()
    return total.ravel() > 2 * total.mean() + 8


def _fragment_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``fragment, k``: the fragment hashes of every set, once per task that holds copies of it."""
    packed = np.packbits(common_counters(docs, words)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, hashes, keys, size, known = Levels(percent), [], [], 0, set()
        common = np.unpackbits(np.frombuffer(packed, dtype=np.uint8)).astype(bool)

        def rows() -> pa.RecordBatch:
            repeated = np.repeat(np.array(keys, dtype=np.int64), [len(h) for h in hashes])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(repeated)], names=["fragment", "k"])

        for batch in batches:
            for _, grams in ngram_sets(batch.column(1), words):
                key = set_key(grams)
                if key and key not in known:
                    known.add(key)
                    hashes.append(fragment_hashes(grams, levels, common))
                    keys.append(key)
                    size += len(hashes[-1])
                if size >= ROWS_PER_BATCH:
                    yield rows()
                    hashes, keys, size = [], [], 0
        if hashes:
            yield rows()

    return docs.mapInArrow(run, "fragment long, k long")


def _segments(docs: DataFrame, words: int) -> DataFrame:
    """``k, part, grams``: each set in coarse fragments of the global order."""
    borders = np.array([(i << 64) // COUNT_FRAGMENTS for i in range(1, COUNT_FRAGMENTS)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, grams = [], [], []
            for _, g in ngram_sets(batch.column(1), words):
                keys += [set_key(g)] * COUNT_FRAGMENTS
                parts += range(COUNT_FRAGMENTS)
                grams += [x.view(np.int64) for x in np.split(g, np.searchsorted(g, borders))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(parts, pa.int32()), pa.array(grams, pa.list_(pa.int64()))], names=["k", "part", "grams"]
            )

    return docs.mapInArrow(run, "k long, part int, grams array<long>")


def _hubs(fragments: DataFrame) -> DataFrame:
    """``k, hub``: each set with the hubs of its shared fragments."""
    group = Window.partitionBy("fragment")
    shared = fragments.withColumn("low", F.min("k").over(group)).withColumn("high", F.max("k").over(group))
    shared = stored(shared.where("low < high").select("fragment", "k").distinct(), "shared-fragments")
    weights = shared.groupBy("k").agg(F.count(F.lit(1)).alias("weight"))
    best = F.max(F.struct("weight", "k")).over(group)["k"]
    return shared.join(weights, "k").withColumn("hub", best).where("k <> hub").select("k", "hub").distinct()


def _beside_hub(pairs: DataFrame, segments: DataFrame, compared: Column) -> DataFrame:
    """``hub, k, n, hub_n`` and a comparison for every pair and coarse fragment."""
    of_hub = segments.select(F.col("k").alias("hub"), "part", F.col("grams").alias("hub_grams"))
    parts = pairs.select("hub", "k").join(segments, "k").join(of_hub, ["hub", "part"])
    return parts.select("hub", "k", F.size("grams").alias("n"), F.size("hub_grams").alias("hub_n"), compared)


def _overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """``hub, k, n, hub_n, overlap``: overlaps counted per coarse fragment and added up."""
    parts = _beside_hub(pairs, segments, F.size(F.array_intersect("grams", "hub_grams")).alias("overlap"))
    return parts.groupBy("hub", "k").agg(*[F.sum(c).alias(c) for c in ("n", "hub_n", "overlap")])


def _overlaps_in_turn(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """As :func:`_overlaps`, one coarse fragment after another.

    Sets are shuffled to their partners, which takes more disk than the sets themselves.
    The files of one fragment are gone before the next one is shuffled.
    """
    overlap = F.size(F.array_intersect("grams", "hub_grams")).alias("overlap")
    parts = [stored(_beside_hub(pairs, segments.where(F.col("part") == i), overlap), "overlaps") for i in range(COUNT_FRAGMENTS)]
    return reduce(DataFrame.unionByName, parts).groupBy("hub", "k").agg(*[F.sum(c).alias(c) for c in ("n", "hub_n", "overlap")])


def _alike(percent: int) -> Column:
    return 100 * F.col("overlap") >= percent * (F.col("n") + F.col("hub_n") - F.col("overlap"))


def _open_members(members: DataFrame) -> DataFrame:
    """The members that can be linked with another one of the hub and are not yet connected with it.

    By the triangle inequality of the Jaccard distance, a member can only be
    linked with one that is linked with the hub if it is ``close`` to the hub.
    """
    count = lambda which: F.count(F.when(F.expr(which), 1))
    hubs = members.groupBy("hub").agg(
        count("linked").alias("inner"), count("close AND NOT linked").alias("middle"), count("NOT linked").alias("outer"),
        (F.min("component") < F.max("component")).alias("apart"),
    )
    needed = F.expr("IF(linked, middle > 0, outer > 1 OR close AND inner > 0)")
    return members.join(hubs.where("outer > 0 AND apart"), "hub").where(needed).select("hub", "k", "n", "linked", "component")


def _usual_ngrams(members: DataFrame, segments: DataFrame) -> DataFrame:
    """``hub, usual``: n-grams that the hub lacks and several of an eighth of its members have.

    Only the order of comparison depends on them, so a sample by hash will do.
    """
    some = members.where(F.pmod(F.xxhash64("k"), F.lit(8)) == 0)
    own = _beside_hub(some, segments, F.array_except("grams", "hub_grams").alias("own"))
    held = own.select("hub", F.explode("own").alias("gram")).groupBy("hub", "gram").agg(F.count(F.lit(1)).alias("n"))
    return held.where("n > 1").groupBy("hub").agg(F.collect_list("gram").alias("usual"))


def _links_beside_hubs(members: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """``a, b``: components with linked members of one hub, where at least one is not linked with the hub.

    A member's difference from the hub lists first the n-grams that the hub lacks, and
    of these the usual ones among its members last. Unlike members have enough others, so
    what most of them have or lack brings no pairs together. Two linked members differ in at most D n-grams: no more
    can come before the first one that they share, and the first m that they share are among
    the first D + m of both lists. What is in one list only is what they differ in, which is
    known but for the ends of long lists. Pairs that pass all tests are compared in coarse
    fragments, as members and hubs are.
    """
    lists = F.struct(F.array_except("grams", "hub_grams").alias("own"), F.array_except("hub_grams", "grams").alias("missing"))
    parts = _beside_hub(members, segments, lists.alias("lists")).groupBy("hub", "k").agg(F.collect_list("lists").alias("lists"))
    parts = parts.join(_usual_ngrams(members, segments), "hub", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
    own, missing = F.flatten("lists.own"), F.flatten("lists.missing")
    ordered = [F.sort_array(x) for x in (F.array_except(own, F.col("usual")), F.array_intersect(own, F.col("usual")), missing)]
    differs = parts.select("hub", "k", F.concat(*ordered).alias("differs"))
    may_differ = lambda a, b: F.floor((a + b) * (100 - percent) / (100 + percent)).cast("int")
    members = members.join(differs, ["hub", "k"]).withColumn("most", may_differ(F.col("n"), F.col("n") * 100 / percent))
    members = members.withColumn("shares", F.floor(F.col("most") / 2).cast("int") + 1).withColumn("size", F.size("differs"))
    members = stored(members.withColumn("early", F.slice("differs", F.lit(1), 3 * F.col("most") + F.col("shares"))).drop("differs"), "differences")

    grams = members.select("hub", "k", "n", "linked", "component", F.posexplode(F.slice("early", F.lit(1), F.col("most") + 1)).alias("before", "gram"))
    side = lambda df, x, *more: df.select("hub", *[F.col(c).alias(f"{c}_{x}") for c in ("k", "n", "component", *more)])
    a, b = side(grams.where("NOT linked"), "a", "before", "gram", "linked"), side(grams, "b", "before", "gram", "linked")
    fits = (
        (F.col("component_a") != F.col("component_b"))
        & (F.col("linked_b") | (F.col("k_a") < F.col("k_b")))
        & (F.col("before_a") + F.col("before_b") <= may_differ(F.col("n_a"), F.col("n_b")))
    )
    pairs = a.join(b, (a["hub"] == b["hub"]) & (F.col("gram_a") == F.col("gram_b")) & fits).select(a["hub"], "k_a", "k_b").distinct()
    more = ("most", "shares", "size", "early")
    full = pairs.join(side(members, "a", *more), ["hub", "k_a"]).join(side(members, "b", *more), ["hub", "k_b"])
    differ = may_differ(F.col("n_a"), F.col("n_b"))
    start = lambda x: F.slice(f"early_{x}", F.lit(1), F.col(f"most_{x}") + F.col(f"shares_{x}"))
    needed = F.least("shares_a", "shares_b", F.greatest("size_a", "size_b") - differ)
    # Any n-gram after the stored start of a list may be shared.
    unknown = F.col("size_a") - F.size("early_a") + F.col("size_b") - F.size("early_b")
    shared = F.size(F.array_intersect("early_a", "early_b")) + unknown
    full = full.where(F.size(F.array_intersect(start("a"), start("b"))) >= needed)
    full = full.where(F.col("size_a") + F.col("size_b") - 2 * shared <= differ)
    pairs = full.groupBy(F.col("k_a").alias("k"), F.col("k_b").alias("hub")).agg(F.first("component_a").alias("a"), F.first("component_b").alias("b"))
    return _links_in_rounds(stored(pairs, "pairs-beside-hubs"), segments, percent)


def _links_in_rounds(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect the same components as all links among the ``pairs`` (``k, hub, a, b``).

    In each round every set is compared with the smallest one it is paired with, which
    gathers sets that are alike around few of them. Pairs that are connected by then need no
    comparison. After some rounds all pairs that are left are compared.
    """
    linked = lambda some: some.join(_overlaps(some, segments), ["hub", "k"]).where(_alike(percent)).select("a", "b")
    turn = lambda some: some.select(F.col("hub").alias("k"), F.col("k").alias("hub"), F.col("b").alias("a"), F.col("a").alias("b"))
    found = []
    for _ in range(HUB_ROUNDS):
        if not pairs.limit(1).count():
            break
        first = pairs.unionByName(turn(pairs)).groupBy("k").agg(F.min(F.struct("hub", "a", "b")).alias("p"))
        first = stored(first.select("k", "p.*"), "first-partners")
        found.append(stored(linked(first), "links-beside-hubs"))
        groups = connected_components(found[-1])
        for end in ("a", "b"):
            top = groups.select(F.col("node").alias(end), F.col("component").alias("top"))
            pairs = pairs.join(top, end, "left").withColumn(end, F.coalesce("top", end)).drop("top")
        compared = first.unionByName(turn(first)).select("k", "hub").distinct()
        pairs = stored(pairs.where("a <> b").join(compared, ["k", "hub"], "left_anti").select("k", "hub", "a", "b"), "pairs-beside-hubs")
    return reduce(DataFrame.unionByName, [*found, linked(pairs)])


def _with_classes(table: DataFrame, classes: DataFrame) -> DataFrame:
    """``table`` with the component of every set.

    A set that more than a thousandth of all documents share would send them all to one task.
    There are less than a thousand such sets, so these are broadcast.
    """
    many = table.count() // HEAVY_SETS
    heavy = classes.where(F.col("copies") > many).select("k", F.col("component").alias("heavy"))
    marked = table.join(F.broadcast(heavy), "k", "left")
    done = marked.where("heavy IS NOT NULL").withColumnRenamed("heavy", "component")
    rest = marked.where("heavy IS NULL").drop("heavy").join(classes.where(F.col("copies") <= many).select("k", "component"), "k", "left")
    return done.unionByName(rest)


def similar_documents(
    df: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every document.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is ``percent`` hundredths or more.
    ``component_id`` is the smallest id reachable over links. Texts are read
    whole; null texts and texts without words have no shingles and no links.
    Ids must be integers and unique; other columns are ignored.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = stored(_set_table(docs, words), "sets")
    sets = table.where("n > 0").groupBy("k").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    stars = stored(_hubs(_fragment_table(docs, words, percent)), "hubs")

    used = stars.select(F.explode(F.array("k", "hub")).alias("k")).distinct().join(sets, "k").select("id")
    segments = stored(_segments(docs.join(used, "id", "left_semi"), words), "segments", by=["part"])
    members = _overlaps_in_turn(stars, segments).select("hub", "k", "n", _alike(percent).alias("linked"), _alike(2 * percent - 100).alias("close"))
    members = stored(members, "members")

    # Links with hubs connect most sets. Only sets of different components are still to be compared.
    near = connected_components(members.where("linked").select(F.col("hub").alias("a"), F.col("k").alias("b")))
    near = near.select(F.col("node").alias("k"), "component")
    members = members.join(near, "k", "left").withColumn("component", F.coalesce("component", "k"))
    wider = connected_components(_links_beside_hubs(stored(_open_members(members), "open-members"), segments, percent))
    wider = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    groups = sets.join(near, "k", "left").withColumn("component", F.coalesce("component", "k")).join(wider, "component", "left")
    groups = groups.select("k", "id", "copies", F.coalesce("wider", "component").alias("component"))
    least = groups.groupBy("component").agg(F.min("id").alias("least"))
    classes = groups.join(least, "component").select("k", "copies", F.col("least").alias("component"))
    return _with_classes(table, classes).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
