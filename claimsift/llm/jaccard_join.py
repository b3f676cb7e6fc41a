"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Two documents link when their shingle sets reach a similarity of 3/4; groups are the
connected components of these links.  The join skips work through relations between sets:

1. Equal sets are one class.  Classes that agree on a band of minimum hashes look at the
   most central of them; where the exact similarity holds, they become its followers, and
   the number of own shingles bounds how far a follower's answers can differ from its leader's.
2. Every set lists its rarest quarter of shingles, which linked sets must share.  Lists hold
   one entry for each pack of leaders (see 3), however many followers share the shingle.  Entries are ordered
   by set size in blocks, and the position of the shingle in its set tells which blocks
   cannot reach the overlap and are skipped.
3. Leaders that resemble one another without linking stand in packs, and the index pairs packs.  Two packs are compared
   exactly in one step, unless bit signatures already show that they cannot link.  The answer settles their followers too wherever the
   bounds allow.  Only members of the rest list their own shingles, and only packs with sets from components still apart are compared.

Hence a group of copies costs one comparison for each member, a crowd of texts that just fail to link
one for each pair of packs, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.filters import filter_bits, passes, spot
from claimsift.llm.graph import components, saved
from claimsift.llm.text_blocks import NON_SPACE, mix, powers, shingle_sets, sliced, tidy

BANDS = 8
COUNTER_BITS = 22  # shingles are counted in so many counters; only speed depends on it
PIECE = 1 << 16  # counters that travel together
BLOCK = 64
PACK = 1 << 15  # shingles that the sets of a pack have together, about; a larger set is a pack of its own
WIDTH = 1 << 14  # shingles compared at once
HELD_PAIRS = 1 << 18  # candidate pairs that a task holds before it drops repeated ones
_EDGES = np.arange(2 * BANDS, dtype=np.uint64) << np.uint64(60)

#: An index entry: its owner, a set or a pack of leaders in whose name their followers are listed too, has this rare shingle.
ENTRY = "shingle long, owner long, n long, reach long"
#: An entry in a set's own name also has the component that the set is known to belong to, its pack, and a bit for each of its rare shingles.
OWN_ENTRY = f"{ENTRY}, part long, pack long, bits0 long, bits1 long, bits2 long, bits3 long"

#: Two sets link when 100 * shared >= 75 * union, that is 7 * shared >= 3 * (sum of sizes).
LINKED = "7 * shared >= 3 * (n_a + n_b)"


def _set_id(shingles: np.ndarray) -> np.int64:
    up, _ = powers(len(shingles))
    return mix(np.array([(shingles * up).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]


def _bands(shingles: np.ndarray) -> list[int]:
    """Hashes of pairs of minima, each minimum taken over a sixteenth of the hash range."""
    at = np.searchsorted(shingles, _EDGES)
    least = np.append(shingles, np.uint64(0))[at]
    pairs = mix(least[0::2] * np.uint64(0xD6E8FEB86659FD93) + least[1::2]) + np.arange(BANDS, dtype=np.uint64)
    return mix(pairs).view(np.int64).tolist()


def _signature(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's hash, in at least twice as many bits as there are shingles."""
    bits = np.zeros(1 << max(6, len(shingles).bit_length() + 1), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _most_shared(a: bytes | None, b: bytes | None, n_a: int, n_b: int) -> int:
    """A bound of how many shingles two sets share: a bit that only one has stands for a shingle the other lacks."""
    if a is None or b is None:
        return min(n_a, n_b)
    size = 8 * min(len(a), len(b))
    folded = []
    for signature in (a, b):
        bits, length = int.from_bytes(signature, "little"), 8 * len(signature)
        while length > size:
            length //= 2
            bits = (bits >> length) | (bits & (1 << length) - 1)
        folded.append(bits)
    return min(n_a - (folded[0] & ~folded[1]).bit_count(), n_b - (folded[1] & ~folded[0]).bit_count())


def _possible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that may link, or whose followers may, by ``(set_id, n, bits, extra, least)``."""
    for side in ("a", "b"):
        pairs = pairs.join(profiles.select(*(F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in profiles.columns)), side)
    shared = F.udf(_most_shared, "long", useArrow=False)("bits_a", "bits_b", "n_a", "n_b")
    return pairs.where(7 * (shared + F.col("extra_a") + F.col("extra_b")) >= 3 * (F.col("least_a") + F.col("least_b"))).select("a", "b")


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                sets = shingle_sets(part.column("text"), NON_SPACE, size)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([_signature(s) for s in sets], pa.binary())], ["id", "n", "set_id", "bands", "bits"])
    return run


def _counters(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Counters of how often shingles occur in all texts; each is shared by some shingles, so rare ones may look less rare.

    The counters have a fixed size and are added up over all tasks, so a shingle that is spread thinly counts like any other.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for part in sliced(batch, "text"):
                np.add.at(counts, _counters(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column("text"), NON_SPACE, size)])), 1)
        yield from pieces({k: x for k, x in enumerate(counts.reshape(-1, PIECE)) if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
        yield from pieces({k: np.minimum(x, 2 ** 32 - 1).astype(np.uint32) for k, x in sums.items()})

    def pieces(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for piece, values in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["piece", "counts"])

    kind = "piece int, counts binary"
    frequencies = np.zeros((1 << COUNTER_BITS) // PIECE * PIECE, np.uint32).reshape(-1, PIECE)
    for piece, counts in docs.select("text").mapInArrow(tidy(count), kind).repartition("piece").mapInArrow(tidy(add), kind).toLocalIterator():
        frequencies[piece] = np.frombuffer(counts, np.uint32)
    return frequencies.ravel()


def _rarest(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The rarest quarter of a set's shingles, of which linked sets must share one; all sets rank shingles alike."""
    return shingles[np.argsort(frequencies[_counters(shingles)], kind="stable")[:len(shingles) // 4 + 1]]


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(set_id, shingles)`` of the wanted ``(set_id, id)``, the id naming one document that has the set."""
    bits = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted, "id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits.value, batch.column("spot").to_numpy())))
            for part in sliced(batch, "text"):
                sets = shingle_sets(part.column("text"), NON_SPACE, size)
                offsets = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))],
                    ["id", "set_id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = docs.select("id", "text", spot("id").alias("spot")).mapInArrow(tidy(read), f"id {kind}, set_id long, shingles array<long>")
    wanted = wanted.select(F.col("set_id").alias("w"), F.col("id").alias("w_id"))
    return (sets.join(wanted, (F.col("set_id") == F.col("w")) & F.col("id").eqNullSafe(F.col("w_id")))
            .select("set_id", "shingles").dropDuplicates(["set_id"]))


def _compared(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets with the sets' sizes and the exact number of shared shingles."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return _overlaps(pairs, saved(_sets_of(docs, classes.join(ends, "set_id").select("set_id", "id"), size), "shingle-sets"))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b"))
    return (pairs.join(first, "a").join(second, "b")
            .select(*pairs.columns, F.size("in_a").alias("n_a"), F.size("in_b").alias("n_b"),
                    F.size(F.array_intersect("in_a", "in_b")).alias("shared")))


def _leaders(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``(set_id, n, leader, extra, region)``: extra bounds how many shingles of the set its leader lacks; sets of a region resemble one set."""
    bands = classes.select("set_id", F.explode("bands").alias("band"))
    crowd = bands.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    inside = bands.join(crowd, "band")
    standing = inside.groupBy("set_id").agg(F.sum("crowd").alias("standing"))
    inside = saved(inside.join(standing, "set_id").select("band", "set_id", "standing"), "bands")
    head = inside.groupBy("band").agg(F.max(F.struct("standing", "set_id")).alias("head"))
    choice = (inside.join(head, "band").where("head.set_id <> set_id")
              .select(F.col("set_id").alias("a"), F.col("head.set_id").alias("b")).distinct())
    alone = classes.select("set_id", "n", "bits", F.lit(0).alias("extra"), F.col("n").alias("least"))
    compared = saved(_compared(docs, classes, saved(_possible(choice, alone), "choices"), size)
                     .join(standing.withColumnRenamed("set_id", "b"), "b"), "compared")
    regions = (compared.where("3 * shared >= n_a + n_b")  # a similarity of at least a half
               .groupBy(F.col("a").alias("set_id")).agg(F.max(F.struct("standing", "b")).alias("best")).select("set_id", F.col("best.b").alias("region")))
    tied = (compared.where(LINKED)
            .groupBy(F.col("a").alias("set_id")).agg(F.max(F.struct("standing", F.col("b").alias("leader"), (F.col("n_a") - F.col("shared")).cast("long").alias("extra"))).alias("best"))
            .select("set_id", "best.leader", "best.extra"))
    while True:  # a leader may follow another; heads stand ever higher, so the chains end
        tied = saved(tied, "leaders")
        above = tied.select(F.col("set_id").alias("leader"), F.col("leader").alias("higher"), F.col("extra").alias("more"))
        if above.join(tied, "leader", "left_semi").isEmpty():
            break
        tied = tied.join(above, "leader", "left").select(
            "set_id", F.coalesce("higher", "leader").alias("leader"), (F.col("extra") + F.coalesce("more", F.lit(0))).alias("extra"))
    return (classes.join(tied, "set_id", "left").join(regions, "set_id", "left")
            .select("set_id", "n", F.coalesce("leader", "set_id").alias("leader"), F.coalesce("extra", F.lit(0)).alias("extra"),
                    F.coalesce("region", "set_id").alias("region")))


def _packed(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``sets(set_id, n, region, extra, least)`` with their signatures, a document's id and a ``pack``: sets of one region, as many as fit."""
    regions = sets.groupBy("region").agg(F.count("*").alias("crowd"), (F.sum("n") / PACK + 1).cast("long").alias("packs")).where("crowd > 1")
    pack = F.xxhash64("region", F.pmod(F.xxhash64("set_id"), "packs"))
    return (sets.join(regions, "region", "left").withColumn("pack", F.when(F.col("crowd") > 1, pack).otherwise(F.col("set_id")))
            .join(classes.select("set_id", "id", "bits"), "set_id").select("set_id", "id", "n", "bits", "extra", "least", "pack"))


def _profiles(packs: DataFrame) -> DataFrame:
    """What bounds the links of each pack; only a set that is alone in its pack keeps its signature."""
    return packs.groupBy(F.col("pack").alias("set_id")).agg(
        F.max("n").alias("n"), F.when(F.count("*") == 1, F.first("bits")).alias("bits"), F.max("extra").alias("extra"), F.min("least").alias("least"))


def _in_common(shingles: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many shingles each two of some sets share; the sets, of sizes ``n``, stand one after another."""
    _, place, times = np.unique(shingles, return_inverse=True, return_counts=True)
    several = times > 1
    kept = several[place]
    owner, place = np.repeat(np.arange(len(n)), n)[kept], (np.cumsum(several) - 1)[place[kept]]
    shared, total = np.zeros((len(n), len(n)), np.int64), int(several.sum())
    for lo in range(0, total, WIDTH):
        here = (place >= lo) & (place < lo + WIDTH)
        has = np.zeros((len(n), min(WIDTH, total - lo)), np.float32)
        has[owner[here], place[here] - lo] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of two packs: links that tie together what is linked, and, without ``b``, each set whose followers may link where it does not.

    Sets of one ``part`` are known to be tied, so a part gives one link at most, however many sets it has here.
    """
    for batch in batches:
        sides = []
        for column in (batch.column("sets_a"), batch.column("sets_b")):
            fields = {name: column.values.field(name) for name in ("set_id", "shingles", "extra", "least", "part")}
            shingles = fields.pop("shingles")
            sides.append((column.offsets.to_numpy(), shingles.offsets.to_numpy(), shingles.values.to_numpy(), *(f.to_numpy() for f in fields.values())))
        first, second = [], []
        for row, same in enumerate(batch.column("a").to_numpy() == batch.column("b").to_numpy()):
            parts = []
            for packs, offsets, shingles, *others in sides[:1] if same else sides:
                lo, hi = packs[row], packs[row + 1]
                parts.append((np.diff(offsets[lo:hi + 1]), shingles[offsets[lo]:offsets[hi]], *(x[lo:hi] for x in others)))
            n, shingles, set_id, extra, least, part = (np.concatenate(x) for x in zip(*parts))
            shared = _in_common(shingles, n)
            linked = (7 * shared >= 3 * (n[:, None] + n)) | (part[:, None] == part)
            group, before = np.arange(len(n)), None
            while before is None or (group != before).any():
                group, before = np.where(linked, group, len(n)).min(axis=1), group
            heads = np.unique(part, return_index=True)[1]
            tied = heads[group[heads] != heads]
            possible = (7 * (shared + extra[:, None] + extra) >= 3 * (least[:, None] + least)) & (group[:, None] != group)
            still_open = set_id[possible.any(axis=1)]
            first += [set_id[tied], still_open]
            second += [pa.array(set_id[group[tied]]), pa.nulls(len(still_open), pa.int64())]
        if first:
            found = pa.table([pa.array(np.concatenate(first)), pa.concat_arrays(second)], ["a", "b"])
            yield from found.group_by(["a", "b"]).aggregate([]).to_batches()  # a pack gives the same findings in many of its pairs


def _settled(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """What :func:`_settle` finds for the pairs of packs ``(a, b)`` of ``sets(set_id, shingles, extra, least, pack, part)``."""
    held = F.collect_list(F.struct("set_id", "shingles", F.col("extra").cast("long").alias("extra"), F.col("least").cast("long").alias("least"), "part"))
    packs = saved(sets.groupBy("pack").agg(held.alias("sets")), "packed-sets")
    # Most packs are single sets, and most of their pairs end here, before they take up memory in a Python process.
    several = (F.size("sets_a") > 1) | (F.size("sets_b") > 1)
    a, b = F.col("sets_a")[0], F.col("sets_b")[0]
    shared = F.size(F.array_intersect(a["shingles"], b["shingles"])) + a["extra"] + b["extra"]
    return (pairs.join(packs.toDF("a", "sets_a"), "a").join(packs.toDF("b", "sets_b"), "b")
            .where(several | (7 * shared >= 3 * (a["least"] + b["least"])))
            .mapInArrow(tidy(_settle), "a long, b long").distinct())


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An index entry for each of a set's ``rare`` shingles, with the batch's other columns.

    ``reach`` is the size of the largest set with which this one can still link if the
    shingle, at its position, is the first that both share.
    """
    for batch in batches:
        rare = batch.column("rare")
        count = np.diff(rare.offsets.to_numpy())
        shingle = rare.flatten().to_numpy()
        owner, n, *others = (np.repeat(batch.column(c).to_numpy(), count) for c in batch.schema.names if c != "rare")
        position = np.arange(len(shingle)) - np.repeat(np.cumsum(count) - count, count)
        yield _merged([shingle, owner, n, 7 * (n - position) // 3 - n, *others])


def _rare_shingles(docs: DataFrame, classes: DataFrame, members: DataFrame, frequencies: Broadcast, size: int) -> DataFrame:
    """Index entries of the shingles that linked sets must share, in the name of the packs of ``members(set_id, n, pack)``."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                sets = shingle_sets(part.column("text"), NON_SPACE, size)
                rare = [_rarest(shingles, frequencies.value) if len(shingles) else shingles for shingles in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), _lists(rare)], ["id", "set_id", "rare"])

    kind = docs.schema["id"].dataType.simpleString()
    owners = classes.join(members, ["set_id", "n"]).select(F.col("set_id").alias("w"), F.col("id").alias("w_id"), "n", F.col("pack").alias("owner"))
    listed = docs.select("id", "text").mapInArrow(tidy(prefixes), f"id {kind}, set_id long, rare array<long>")
    return (listed.join(owners, (F.col("set_id") == F.col("w")) & F.col("id").eqNullSafe(F.col("w_id")))
            .select("owner", "n", "rare").mapInArrow(tidy(_entries), ENTRY))


def _own_entries(sets: DataFrame, frequencies: Broadcast) -> DataFrame:
    """Index entries of ``sets(set_id, shingles, pack, part)`` in their own name."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.values.to_numpy().view(np.uint64) for s in batch.column("shingles")]
            rare = [_rarest(s, frequencies.value) for s in sets]
            bits = np.zeros((len(sets), 256), bool)
            for row, shingles in zip(bits, rare):
                row[(shingles & np.uint64(255)).astype(np.int64)] = True
            words = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("owner"), pa.array([len(s) for s in sets], pa.int64()), batch.column("part"), batch.column("pack"), *map(pa.array, words.T.copy()), _lists(rare)],
                ["owner", "n", "part", "pack", *(f"bits{k}" for k in range(4)), "rare"])

    named = sets.select(F.col("set_id").alias("owner"), "part", "pack", "shingles")
    return (named.mapInArrow(tidy(prefixes), "owner long, n long, part long, pack long, bits0 long, bits1 long, bits2 long, bits3 long, rare array<long>")
            .mapInArrow(tidy(_entries), OWN_ENTRY))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def _merged(columns: list[np.ndarray]) -> pa.RecordBatch:
    """One entry for each shingle and owner: the least size and farthest reach of all that it lists."""
    order = np.lexsort((columns[1], columns[0]))
    shingle, owner, n, reach, *others = (x[order] for x in columns)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(shingle) != 0) | (np.diff(owner) != 0)])) if len(shingle) else order
    if len(new):
        n, reach = np.minimum.reduceat(n, new), np.maximum.reduceat(reach, new)
    names = [c.split()[0] for c in (OWN_ENTRY if others else ENTRY).split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (shingle[new], owner[new], n, reach, *(x[new] for x in others))], names)


def _share_enough(n: np.ndarray, bits: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs of sets may have as many rare shingles in common as linked sets must.

    Of ``n`` shingles, ``n - shared`` are not in the other set.  What the rarest quarters hold beyond that many is in both.
    A bit that only one quarter has stands for a shingle that the other lacks.
    """
    rare = n // 4 + 1
    needed = -(-3 * (n[x] + n[y]) // 7) + np.minimum(rare[x] - n[x], rare[y] - n[y])
    lacks = lambda a, b: np.bitwise_count(bits[a] & ~bits[b]).sum(axis=1, dtype=np.int64)
    return np.minimum(rare[x] - lacks(x, y), rare[y] - lacks(y, x)) >= needed


def _pairs_of_list(owner: np.ndarray, n: np.ndarray, reach: np.ndarray, *others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of packs from one shingle's list that can still link and are not in one component, skipping blocks that hold none."""
    part, pack = others[:2] if others else (owner, owner)
    _, place, size = np.unique(part, return_inverse=True, return_counts=True)
    crowd = np.where(size[place] > BLOCK, place, -1)  # large components stand together, so that their blocks are skipped whole
    order = np.lexsort((n, crowd))
    pack, part, n, reach, crowd = (x[order] for x in (pack, part, n, reach, crowd))
    bits = np.stack([x[order] for x in others[2:]], 1).view(np.uint64) if others else None
    starts = np.arange(0, len(n), BLOCK)
    last = np.append(starts[1:], len(n)) - 1
    least, farthest = np.minimum.reduceat(n, starts), np.maximum.reduceat(reach, starts)
    for i, lo in enumerate(starts):
        mine = slice(lo, last[i] + 1)
        possible = (farthest[i] >= least[i:]) & (farthest[i:] >= least[i]) & ((crowd[lo] < 0) | (crowd[lo] != crowd[last[i:]]))
        for j in np.flatnonzero(possible) + i:
            other = slice(starts[j], last[j] + 1)
            fits = (reach[mine, None] >= n[None, other]) & (reach[None, other] >= n[mine, None]) & (part[mine, None] != part[None, other])
            x, y = np.nonzero(np.triu(fits, 1) if i == j else fits)
            x, y = x + lo, y + starts[j]
            if others:
                enough = _share_enough(n, bits, x, y)
                x, y = x[enough], y[enough]
            if len(x):
                yield pack[x], pack[y]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from entries sorted by shingle; one shingle's list is held at a time."""
    held = None
    for batch in _with_end(batches):
        if batch is not None:
            held = batch if held is None else pa.concat_batches([held, batch])
            columns = [c.to_numpy() for c in held.columns]
            whole = int(np.searchsorted(columns[0], columns[0][-1])) if held.num_rows else 0
            ready, held = _merged([c[:whole] for c in columns]), _merged([c[whole:] for c in columns])
        elif held is not None:
            ready = held
        else:
            return
        shingle, *columns = (c.to_numpy() for c in ready.columns)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(shingle) != 0])) if len(shingle) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(shingle))
        owner, n, reach = columns[:3]
        simple = ends - starts == 2 if len(columns) == 3 else np.zeros(len(starts), bool)
        two = starts[simple]
        fits = (reach[two] >= n[two + 1]) & (reach[two + 1] >= n[two])
        found = [(owner[two][fits], owner[two + 1][fits])]
        rest = (ends - starts > 1) & ~simple
        count = 0
        for lo, hi in zip(starts[rest], ends[rest]):
            for pairs in _pairs_of_list(*(c[lo:hi] for c in columns)):
                found.append(pairs)
                count += len(pairs[0])
                if count > HELD_PAIRS:
                    yield _distinct_pairs(found)
                    found, count = [], 0
        if found:
            yield _distinct_pairs(found)


def _paired(entries: DataFrame) -> DataFrame:
    """Distinct candidate pairs ``(a, b)`` of packs from index entries."""
    return entries.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(tidy(_candidates), "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _distinct_pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document, its own columns left out.

    Words are runs of characters other than ASCII white space, with ASCII letters lower-cased.
    A text of fewer than ``size`` words has one shingle, its whole sequence.  A null text or one
    without words has no shingles, links with nothing and is its own component.  ``component_id``
    is the smallest id of the group; null ids are kept and name a group only if it has no other.
    Repeated rows come out as often as they went in.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = saved(docs.mapInArrow(tidy(_describe(size)), f"id {kind}, n long, set_id long, bands array<long>, bits binary"), "sets")
    classes = saved(described.where("n > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "classes")
    members = saved(_leaders(docs, classes, size), "members")
    links = members.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))

    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))
    spread = members.groupBy(F.col("leader").alias("set_id")).agg(F.max("extra").alias("extra"), F.min("n").alias("least"))
    packs = saved(_packed(members.where("set_id = leader").drop("extra").join(spread, "set_id"), classes), "packs")
    listed = members.join(packs.select(F.col("set_id").alias("leader"), "pack"), "leader").select("set_id", "n", "pack")
    inside = packs.groupBy("pack").count().where("count > 1").select(F.col("pack").alias("a"), F.col("pack").alias("b"))
    pairs = saved(_paired(_rare_shingles(docs, classes, listed, frequencies, size)).unionByName(inside), "pairs")
    pairs = saved(_possible(pairs, _profiles(packs)), "possible")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("pack")).distinct()
    sets = _sets_of(docs, packs.join(ends, "pack"), size).join(packs.select("set_id", "extra", "least", "pack", F.col("set_id").alias("part")), "set_id")
    settled = saved(_settled(pairs, sets), "settled")
    links = links.unionByName(settled.where("b is not null"))
    groups = saved(components(links), "groups")

    left = settled.where("b is null").select(F.col("a").alias("leader"))
    if not left.isEmpty():  # a follower may link where its leader does not
        alone = members.join(left, "leader").select("set_id", "n", "region", F.lit(0).alias("extra"), F.col("n").alias("least"))
        packs = saved(_packed(alone, classes), "packs")
        known = (packs.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                 .select("set_id", "extra", "least", "pack", F.coalesce("component", "set_id").alias("part")))
        sets = saved(_sets_of(docs, packs, size).join(known, "set_id"), "shingle-sets")
        pairs = saved(_paired(_own_entries(sets, frequencies)), "pairs")
        links = links.unionByName(_settled(saved(_possible(pairs, _profiles(packs)), "possible"), sets).where("b is not null"))
        groups = saved(components(links), "groups")

    named = (described.select("id", "set_id").where("set_id is not null")
             .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .groupBy(F.coalesce("component", "set_id").alias("component")).agg(F.min("id").alias("component_id")))
    return (described.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")).join(named, "component", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def one_per_group(documents: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; documents without words all stay.

    Rows equal in id and text are the same document and stay together.  A document without an id stays only if no other of its group has one.
    """
    id_column, text = options.pop("id_column", "doc_id"), options.get("text", "text")
    # Documents without an id, and any that share one, are told apart by their texts.
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text).alias("content"))
    groups = near_duplicate_groups(documents.select(key.alias("__key"), text), id_column="__key", **options)
    surplus = groups.where(F.col("__key") != F.col("component_id")).select(F.col("__key").alias("__surplus")).distinct()
    same = [key[part].eqNullSafe(F.col(f"__surplus.{part}")) for part in ("content", "id")]
    return documents.join(surplus, same[0] & same[1], "left_anti")
