"""Near-duplicate documents: MinHash with tensored banding, every link confirmed on the full sets.

A document's set holds its distinct runs of ``shingle`` words (A-Z lowered).
Two collections of ``bands`` small keys, each made of ``rows`` minima, are
worked out per document; the table keys are all pairs of one small key from
either collection. ``bands ** 2`` tables so cost only ``2 * bands * rows``
hash functions. Two documents whose sets overlap by ``s`` of their union share
a table key with probability ``(1 - (1 - s**rows)**bands) ** 2``: 0.9998 at 0.8
for the defaults.

Documents with equal sets count as one until the end. A bucket of any size is
first compared with its smallest id alone, and what this leaves apart with one
more member, another in each bucket. Only documents that are still in another
component are compared with the rest of their buckets. Sets are read only for
pairs that their sizes and parities don't rule out. A parity bit tells whether an odd number of
a set's runs fall into the bit's share of the hash range; where two sets' bits
differ, at least one run is in one set only, so no true link is ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.frames import settled, stored
from tillroll.llm.wordscan import mix, slices

BANDS = 9
ROWS = 2
PARITY_LONGS = 16


def _shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word runs; one run of all words if it has fewer."""
    for part in slices(texts):
        words = part.word_hashes()
        runs = words.copy()
        for k in range(1, min(shingle, len(words))):
            runs[: len(words) - k] = mix(runs[: len(words) - k] * np.uint64(3) + words[k:])
        for first, end in zip(part.first_word[:-1], part.first_word[1:]):
            if end - first >= shingle:
                yield np.unique(runs[first : end - shingle + 1])
            elif end > first:
                whole = words[first]
                for other in words[first + 1 : end]:
                    whole = mix(whole[None] * np.uint64(3) + other)[0]
                yield mix(np.array([whole + np.uint64(end - first)]))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, its parity bits and its small keys."""
    factors = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    bits = np.uint64(64 * PARITY_LONGS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parity, keys = [], [], [], []
            for found in _shingle_sets(batch.column("text"), shingle):
                sizes.append(len(found))
                digests.append((found.sum(dtype=np.uint64), mix(found ^ factors[0]).sum(dtype=np.uint64)))
                odd = np.bincount((found >> np.uint64(40)) % bits, minlength=int(bits)) & 1
                parity.append(np.packbits(odd.astype(bool)).view(np.int64))
                if len(found):
                    least = np.array([(found * factor).min() for factor in factors])
                    least = least.reshape(2 * bands, rows)
                    key = np.arange(2 * bands, dtype=np.uint64)
                    for column in least.T:
                        key = mix(key + column)
                    keys.append(key.view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    pa.array(parity, pa.list_(pa.int64())),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "parity", "keys"],
            )

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, parity array<long>, keys array<long>"
    return docs.mapInArrow(sign, schema)


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.mapInArrow(read, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by at least ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
        .where(F.col("both") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("both")) * percent)
        .select("a", "b")
    )


def _possible(percent: int) -> Column:
    """False where the sizes or parities of two sets (``n_shingles, parity`` and ``own_*``) rule a link out."""
    sizes = F.col("n_shingles") + F.col("own_n_shingles")
    apart = sum(
        (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("own_parity")[i])) for i in range(PARITY_LONGS)), F.lit(0)
    )
    least = F.greatest(F.abs(F.col("n_shingles") - F.col("own_n_shingles")), apart)
    return least * (100 + percent) <= sizes * (100 - percent)


def _likely(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets' sizes and parities leave a link possible; no set is read for this."""
    facts = firsts.select("doc_id", "n_shingles", "parity")
    own = facts.select(*(F.col(c).alias(f"own_{c}") for c in facts.columns))
    likely = pairs.distinct().join(own, F.col("a") == F.col("own_doc_id")).join(facts, F.col("b") == F.col("doc_id"))
    return likely.where(_possible(percent)).select("a", "b")


def _left_apart(placed: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket in different components, one of them outside the main one, that may be linked."""
    placed = placed.select("key", "component", "main", "doc_id", "n_shingles")
    placed = placed.join(firsts.select("doc_id", "parity"), "doc_id")
    strays = placed.where("component != main").select(
        "key", *(F.col(c).alias(f"own_{c}") for c in ("doc_id", "component", "n_shingles", "parity"))
    )
    return (
        strays.join(placed, "key")
        .where("component != own_component")
        .where(_possible(percent))
        .select(F.least("doc_id", "own_doc_id").alias("a"), F.greatest("doc_id", "own_doc_id").alias("b"))
        .distinct()
    )


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with their ``component`` so far, and the ``main`` one of the bucket: that of its smallest id.

    Buckets that lie in one component have nothing left to find and are left out.
    """
    found = components(links, "a", "b").withColumnRenamed("node", "doc_id")
    placed = members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = placed.where("doc_id = hub").select("key", F.col("component").alias("main"))
    placed = settled(placed.join(main, "key"))
    return placed.join(placed.where("component != main").select("key").distinct(), "key", "left_semi")


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents linked by near-equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the one document of each group that has this id. A null or blank text has
    an empty set and is linked with nothing. Rows that share an id share its
    component; rows without an id get a null component and are kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    signed = stored(_signatures(docs, shingle, bands, rows), "signatures")
    classes = (
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("digest_a", "digest_b", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"))
    )
    classes = stored(classes, "classes")
    firsts = signed.join(
        classes.select(F.col("first_id").alias("doc_id"), "digest_a", "digest_b", "n_shingles"),
        ["doc_id", "digest_a", "digest_b", "n_shingles"],
        "left_semi",
    )
    side = lambda start: F.slice("keys", start, bands)
    tables = F.flatten(F.transform(side(1), lambda x: F.transform(side(bands + 1), lambda y: F.xxhash64(x, y))))
    keyed = firsts.select("doc_id", "n_shingles", F.explode(tables).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("last > hub")
    members = stored(keyed.join(hubs.select("key", "hub"), "key"), "buckets")

    near = members.select("doc_id").distinct()
    sets = stored(_sets(docs.join(near, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle), "shingles")

    pairs = members.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    links = stored(_confirmed(_likely(pairs, firsts, percent), sets, percent), "links")

    placed = _placed(members, links)
    second = placed.where("component = main").groupBy("key")
    second = second.agg(F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("b"))
    pairs = placed.where("component != main").select("key", F.col("doc_id").alias("a")).join(second, "key")
    likely = _likely(pairs.select("a", "b"), firsts, percent)
    links = stored(links.union(_confirmed(likely, sets, percent)), "links")

    rest = _left_apart(_placed(members, links), firsts, percent)
    found = components(links.union(_confirmed(rest, sets, percent)), "a", "b")

    groups = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "first_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.join(groups, ["digest_a", "digest_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
