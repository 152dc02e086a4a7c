"""Group near-duplicate documents with circulant MinHash and exact verification.

One permutation scatters a document's word shingles over a circle; a second
one, shifted by one place for each coordinate, gives the whole MinHash
signature.  Documents that agree in a band of coordinates become candidates,
and a pair is linked only if the full shingle sets are similar enough.  Small
parity maps of the sets rule out most other pairs before that, without an error.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.shipping import ship_package
from payrisk.llm.components import components
from payrisk.llm.membership import bit_map, may_hold
from payrisk.llm.scratch import Scratch
from payrisk.llm.words import WordHashes, blocks, hash_words, mix, shingles

WIDTH = 5
SIMILAR_PERCENT = 75
BANDS = 28
ROWS = 4
PARITY_BITS = 1024
SKETCH = "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII blanks, with ASCII letters in lower case."""
    return (text or b"").lower().split()


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of a word sequence, in order."""
    ordered = np.sort(shingles(hashes, WIDTH))
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def permute(places: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 32-bit numbers: each step can be undone, so no two places meet."""
    places = places ^ (places >> np.uint32(16))
    for factor, shift in ((0x9E3779B1, 15), (0x85EBCA77, 16)):
        places *= np.uint32(factor)
        places ^= places >> np.uint32(shift)
    return places


class CirculantMinHash:
    """Signatures over a circle of 2**32 places, so that even texts of millions of words rarely agree by chance.

    A shingle's hash is its place on the circle (the first permutation).  The
    second one is computed, not stored; coordinate k reads it k places on.
    """

    def __init__(self, coordinates: int):
        self.coordinates = coordinates

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row of coordinates for each non-empty set of hashes."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        places = np.concatenate(sets).astype(np.uint32)
        return np.stack([np.minimum.reduceat(permute(places + np.uint32(k)), starts)
                         for k in range(self.coordinates)], axis=1)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash for each band of ``rows`` coordinates; equal hashes mean the same band."""
    bands = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    total = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return total.view(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """For each remainder of the hashes, whether an odd number of shingles has it; 64 to a number.

    Where the maps of two sets differ, one of the sets has a shingle that the other
    lacks, and it is another one at each place.
    """
    held = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """False if the parity maps of a member and a hub prove that too few shingles are common to both."""
    unshared = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("hub_parity")[k])) for k in range(PARITY_BITS // 64))
    return unshared * (100 + percent) <= (F.col("n") + F.col("hub_n")) * (100 - percent)


def sketches(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """Shingle count, hash of the shingle set and band hashes of each whole text."""
    def sketch(batches):
        cache, minhash = WordHashes(), CirculantMinHash(bands * rows)
        for block in blocks(batches):
            flat, starts = hash_words([words_of(t) for t in block.column("text").to_pylist()], cache)
            sets = [shingle_set(flat[a:b]) for a, b in zip(starts, starts[1:])]
            filled = [s for s in sets if len(s)]
            found = iter(band_hashes(minhash.signatures(filled), rows).tolist() if filled else ())
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array((hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), pa.binary()),
                pa.array((next(found) if len(s) else [] for s in sets), pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "bands"])

    return documents.mapInArrow(sketch, SKETCH)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(doc_id, shingles, parity): the full, ordered set of each whole text, and its parity map."""
    def sets(batches):
        cache = WordHashes()
        for block in blocks(batches):
            flat, starts = hash_words([words_of(t) for t in block.column("text").to_pylist()], cache)
            found = [shingle_set(flat[a:b]) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                pa.array([parity_map(s) for s in found], pa.list_(pa.int64()))], names=["doc_id", "shingles", "parity"])

    return texts.mapInArrow(sets, "doc_id bigint, shingles array<bigint>, parity array<bigint>")


def reachable_sizes(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, parity, n, reach): size of each set and the largest set that could still be similar to it.

    Shingles that no other set holds cannot be shared, which bounds the
    similarity with every other set without comparing them.
    """
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
           .where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own")))
    n = F.size("shingles")
    shareable = n - F.coalesce("own", F.lit(0))
    return sets.join(own, "doc_id", "left").select(
        "doc_id", "parity", n.alias("n"), (F.floor(shareable * (100 + percent) / percent) - n).alias("reach"))


def compare_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, similar): whether the full shingle sets of a pair share ``percent`` of their union."""
    def shared(a: np.ndarray, b: np.ndarray) -> int:
        both = np.concatenate((a, b))
        both.sort()
        return int((both[1:] == both[:-1]).sum())

    def confirm(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set")):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                common = shared(a, b)
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).append_column("similar", pa.array(similar, pa.bool_()))

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    return (pairs.join(second, "b").join(first, "a").select("a", "b", "a_set", "b_set")
            .mapInArrow(confirm, "a bigint, b bigint, similar boolean"))


def open_buckets(buckets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Bucket members that may still have an undiscovered link, each with its current root."""
    if roots is None:
        rooted = buckets.withColumn("root", F.col("doc_id"))
    else:
        rooted = (buckets.join(roots, F.col("doc_id") == F.col("node"), "left")
                  .select(*buckets.columns, F.coalesce("root", "doc_id").alias("root")))
    smallest = buckets.groupBy("bucket").agg(F.min("n").alias("smallest"))
    rooted = rooted.join(smallest, "bucket").where("reach >= smallest").drop("smallest")
    apart = (rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("bucket"))
    return rooted.join(apart, "bucket")


def links_within(buckets: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame | None:
    """(node, root) of the classes that links within buckets connect; None if there are no links to find.

    Each round compares the members of an open bucket with its hubs, the
    members with the fewest shingles of their own.  The hubs then leave the
    bucket, since everything about them is known.  Members already connected
    with a hub, or too different from it in size, own shingles or parity map, need
    no comparison.  A bucket closes when all that are left in it are connected;
    the number of hubs grows from round to round, so this takes few rounds.
    """
    tested = roots = None
    hubs_each = 1
    while True:
        members = scratch.write(open_buckets(buckets, roots))
        scratch.drop(buckets)
        if members.isEmpty():
            return roots
        order = Window.partitionBy("bucket").orderBy(F.col("n") - F.col("reach"), "doc_id")
        hubs = (members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= hubs_each)
                .select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("doc_id", "parity", "n", "reach", "root"))))
        pairs = (members.join(hubs, "bucket")
                 .where("root <> hub_root and n <= hub_reach and hub_n <= reach").where(may_be_similar(percent))
                 .select(F.least("doc_id", "hub_doc_id").alias("a"), F.greatest("doc_id", "hub_doc_id").alias("b"))
                 .distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        compared = scratch.write(compare_pairs(pairs, sets, percent))
        tested = compared if tested is None else tested.unionAll(compared)
        if not compared.where("similar").isEmpty():
            roots = scratch.write(components(tested.where("similar"), scratch))
        gone = hubs.select("bucket", F.col("hub_doc_id").alias("doc_id"))
        buckets = scratch.write(members.drop("root").join(gone, ["bucket", "doc_id"], "left_anti"))
        scratch.drop(members)
        hubs_each *= 32


def near_duplicate_groups(documents: DataFrame, *, percent: int = SIMILAR_PERCENT, bands: int = BANDS,
                          rows: int = ROWS) -> DataFrame:
    """Give each document the smallest ``doc_id`` that a chain of near duplicates leads to.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union.  A shorter text is one shingle; a text without
    words, or a null one, is linked with nothing.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, a row for each distinct id (of rows
    that repeat one, any text counts); rows without a ``doc_id`` are left out.

    Texts with the same set are one class, and only its first document is
    compared with others, among the classes that share a band with it.
    """
    spark = documents.sparkSession
    ship_package(spark)
    scratch = Scratch(spark)
    texts = (documents.where("doc_id is not null")
             .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    known = scratch.write(sketches(texts, bands, rows))
    classes = known.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_doc"))
    members = (known.join(classes.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
               .select(F.explode("bands").alias("bucket"), "doc_id"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = scratch.write(members.join(shared.select("bucket"), "bucket"))
    candidates = buckets.select("doc_id").distinct()
    marks = bit_map(candidates, "doc_id")

    def wanted(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(marks.value, batch.column("doc_id").to_numpy())))

    involved = texts.mapInArrow(wanted, "doc_id bigint, text binary").join(candidates, "doc_id", "left_semi")
    sets = scratch.write(shingle_sets(involved).dropDuplicates(["doc_id"]))
    sized = scratch.write(buckets.join(reachable_sizes(sets, percent), "doc_id"))
    scratch.drop(buckets)
    roots = links_within(sized, sets, percent, scratch)
    groups = classes.withColumn("root", F.col("first_doc")) if roots is None else classes.join(
        roots, F.col("first_doc") == F.col("node"), "left").select("set_hash", F.coalesce("root", "first_doc").alias("root"))
    result = (known.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash", "left")
              .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                     F.coalesce(F.min("root"), "doc_id").alias("component_id")))
    return scratch.finish(result)
