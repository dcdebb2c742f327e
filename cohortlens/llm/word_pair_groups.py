"""Near-duplicate groups of documents by the share of word pairs they have in common.

A document's set holds its distinct pairs of neighbouring words. Two documents
are linked when their sets share at least ``SHARE`` of their union.

Candidates come from fast similarity sketches. In every round each element is
thrown into one of the sketch's bins, and a bin keeps its smallest value; values
of a later round are larger, so rounds end when all bins are filled. From round
``BINS`` on, a round fills one bin from all elements, so even a set of one pair
fills its sketch. Two sets agree in a bin as often as their similarity says,
with the spread of independent draws. Bins are joined to bands; of the sets that
agree in a band, those whose sketches are close enough are compared in full.

First each set is held against one other set, the same for most of its likes,
which joins most near copies. Then only sets outside a band's largest group are
held against the band. Sets that meet in bands of many are compared in blocks,
which return the links that connect them instead of all linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.simhash_groups import components
from cohortlens.llm.texts import batches
from cohortlens.operators.joins import join_lookup
from cohortlens.session import materialize, work_dir

# Least part of the union that two linked sets share, in percent.
SHARE = 80
# Two sets of this similarity agree in none of the bands once in 300 million times.
BANDS, BAND_BINS = 64, 6
BINS = BANDS * BAND_BINS
# Lowest bits of the bins in which two sketches may differ. Half of the bins that disagree
# do, so linked sets differ in 38 of 384 on average, and in over 80 once in 300 million times.
DIFFERENT = 80
EMPTY = np.uint64(2 ** 64 - 1)
# Sets in a band that are compared pair by pair; more of them are compared in blocks.
PAIRED = 32
# Sets and elements on each side of a block, on average.
BLOCK_ROWS, BLOCK_ELEMENTS = 512, 1_000_000
# Elements that are counted at once in a block.
COLUMNS = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of every 64-bit number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_pairs(text: str) -> np.ndarray:
    """Distinct hashes of a text's neighbouring words, in order of size.

    Only the letters A-Z are lower-cased and only ASCII white space separates
    words. A text of one word has that word as its only element.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) > 1:
        hashes = mix(mix(hashes[:-1]) + hashes[1:])
    return np.unique(hashes)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each of ``sets``; an empty set keeps empty bins."""
    bins = np.full((len(sets), BINS), EMPTY)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    for number in range(2 * BINS):
        if not len(elements):
            break
        drawn = mix(elements + mix(np.array([number + 1], np.uint64)))
        place = (drawn % np.uint64(BINS)).astype(np.int64) if number < BINS else number - BINS
        np.minimum.at(bins.reshape(-1), owner * BINS + place, (np.uint64(number) << np.uint64(54)) | (drawn >> np.uint64(10)))
        open_sets = (bins == EMPTY).any(axis=1)
        if not open_sets[owner].all():
            elements, owner = elements[open_sets[owner]], owner[open_sets[owner]]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch; bands of different places never share one."""
    parts = bins.reshape(len(bins), BANDS, BAND_BINS)
    start = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    return reduce(lambda key, n: mix(key + parts[:, :, n]), range(BAND_BINS), mix(start)).view(np.int64)


def _lists(rows: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.view(np.int64)))


def describe(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set and the sketch of every row (doc_id, text), handed on a few million characters at a time."""
    for frame in frames:
        start = 0
        for texts in batches([text or "" for text in frame.column("text").to_pylist()]):
            sets = [word_pairs(text) for text in texts]
            sizes, bins = np.fromiter(map(len, sets), np.int64, len(sets)), sketch(sets)
            signs = np.packbits((bins & np.uint64(1)).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([
                frame.column("doc_id").slice(start, len(texts)), pa.array(sizes),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                _lists(band_keys(bins).reshape(-1), np.arange(len(sets) + 1) * BANDS),
                _lists(signs.reshape(-1), np.arange(len(sets) + 1) * (BINS // 64)),
                _lists(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))],
                ["doc_id", "n_shingles", "content", "bands", "bits", "shingles"])
            start += len(texts)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets share at least ``SHARE`` percent of their union."""
    def with_both(pairs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        one, other = (rows.select(F.col("row").alias(side), F.col(name).alias(f"of_{side}")) for side in ("a", "b"))
        return pairs.join(other, "b").join(one, "a")

    differing = sum((F.bit_count(F.col("of_a")[i].bitwiseXOR(F.col("of_b")[i])) for i in range(BINS // 64)), F.lit(0))
    close = materialize(with_both(pairs, sets, "bits").where(differing <= DIFFERENT).select("a", "b"))
    # Only the sets that are compared in full are moved.
    needed = materialize(close.select(F.explode(F.array("a", "b")).alias("row")).distinct())
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (with_both(close, join_lookup(sets, needed, "row", "left_semi"), "shingles")
            .where(100 * common >= SHARE * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def share_matrix(asking: pa.Table, others: pa.Table) -> np.ndarray:
    """Whether the set of each row of ``asking`` shares enough with that of each row of ``others``."""
    sides = []
    for table in (asking, others):
        lists = table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        sides.append((lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), sizes))
    both = np.intersect1d(sides[0][0], sides[1][0])
    common = np.zeros((len(asking), len(others)), np.float32)
    places = []
    for elements, owner, _ in sides:
        held = np.isin(elements, both)
        place = np.searchsorted(both, elements[held])
        order = np.argsort(place, kind="stable")
        places.append((place[order], owner[held][order]))
    for first in range(0, len(both), COLUMNS):
        marks = []
        for (place, owner), count in zip(places, common.shape):
            low, high = np.searchsorted(place, [first, first + COLUMNS])
            marks.append(np.zeros((count, COLUMNS), np.float32))
            marks[-1][owner[low:high], place[low:high] - first] = 1
        common += marks[0] @ marks[1].T
    return 100 * common >= SHARE * (sides[0][2][:, None] + sides[1][2] - common)


def link_block(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect the linked rows of one block, at most one for each row."""
    asks = table.column("asks")
    asking, others = table.filter(asks), table.filter(pc.invert(asks))
    a, b = asking.column("row").to_numpy(), others.column("row").to_numpy()
    least_a, least_b = a, b
    if len(a) and len(b):
        linked, none = share_matrix(asking, others), np.iinfo(np.int64).max
        while True:
            next_a = np.minimum(least_a, np.where(linked, least_b, none).min(axis=1))
            next_b = np.minimum(least_b, np.where(linked, next_a[:, None], none).min(axis=0))
            if (next_a == least_a).all() and (next_b == least_b).all():
                break
            least_a, least_b = next_a, next_b
    rows, least = np.concatenate([a, b]), np.concatenate([least_a, least_b])
    return pa.table({"a": rows[rows != least], "b": least[rows != least]})


def family_links(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) among the rows of ``crowded`` (band, row, n, of) that lie in different groups ``of``.

    Rows that meet in a crowded band, directly or through others, are a family.
    All its rows outside its largest group are held against the whole family, in
    blocks of bounded size, and a block returns no more links than it has rows.
    """
    firsts = crowded.groupBy("band").agg(F.min("row").alias("b"))
    family = components(crowded.join(firsts, "band").select(F.col("row").alias("a"), "b").distinct())
    rows = materialize(crowded.select("row", "n", "of").distinct().join(family.withColumnRenamed("node", "row"), "row"))
    groups = rows.groupBy("component", "of").agg(F.count("*").alias("members"), F.sum("n").alias("elements"))
    blocks = F.greatest(F.ceil(F.sum("members") / BLOCK_ROWS), F.ceil(F.sum("elements") / BLOCK_ELEMENTS))
    plan = groups.groupBy("component").agg(F.max(F.struct("members", "of"))["of"].alias("main"), blocks.cast("int").alias("blocks"))
    dealt = (rows.join(plan, "component").select("component", "row", "blocks", (F.col("of") != F.col("main")).alias("outside"))
             .withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asking = dealt.where("outside").select("component", "row", F.lit(True).alias("asks"), F.col("own").alias("i"), F.explode(every).alias("j"))
    # Two rows outside the largest group meet once.
    upto = F.when(F.col("outside"), F.sequence(F.lit(0), F.col("own"))).otherwise(every)
    others = dealt.select("component", "row", F.lit(False).alias("asks"), F.explode(upto).alias("i"), F.col("own").alias("j"))
    needed = join_lookup(sets.select("row", "shingles"), rows.select("row"), "row", "left_semi")
    return (asking.unionByName(others).join(needed, "row").groupBy("component", "i", "j")
            .applyInArrow(link_block, "a long, b long"))


def set_links(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the linked ones among different sets (row, n_shingles, bands, bits, shingles)."""
    banded = sets.select("row", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    held = materialize(banded.join(shared, "band"))
    # The least changed of many copies has most bands in common with the others, so most of them are linked to it.
    known = held.groupBy("row").agg(F.sum("members").alias("met"))
    leads = held.join(known, "row").groupBy("band").agg(F.max(F.struct("met", "row")).alias("lead"))
    pairs = (held.join(leads, "band").groupBy(F.col("row").alias("a")).agg(F.max("lead").alias("lead"))
             .select("a", F.col("lead.row").alias("b")).where("a <> b"))
    links = materialize(compare(pairs, sets))
    # Only bands that still hold several groups are looked at again.
    grouped = held.join(components(links), F.col("row") == F.col("node"), "left").select(
        "band", "row", "n", F.coalesce("component", "row").alias("of"))
    largest = (grouped.groupBy("band", "of").agg(F.count("*").alias("members")).groupBy("band")
               .agg(F.max(F.struct("members", "of"))["of"].alias("main"), F.sum("members").alias("all"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    mixed = materialize(grouped.join(largest, "band"))
    few = mixed.where(F.col("all") <= PAIRED)
    outside = few.where("of <> main").select("band", F.col("row").alias("b"), F.col("n").alias("m"), F.col("of").alias("other"))
    # A set of another size cannot share enough.
    fits = 100 * F.least("n", "m") >= SHARE * F.greatest("n", "m")
    pairs = (few.join(outside, "band").where((F.col("of") != F.col("other")) & fits)
             .select(F.greatest("row", "b").alias("a"), F.least("row", "b").alias("b")).distinct())
    links = links.unionByName(compare(pairs, sets))
    crowded = mixed.where(F.col("all") > PAIRED).select("band", "row", "n", "of")
    if crowded.limit(1).count():
        links = links.unionByName(family_links(crowded, sets))
    return components(links)


def group_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``component_id`` is the smallest doc_id of the group, and ``kept`` marks the
    document that has it. Null and empty texts and texts without words have no
    shingles and are each alone, also beside one another. Rows with a null
    doc_id are grouped but never name a group; alone, or among their like, they
    are kept. Repeated rows stay repeated. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'word_pair_groups')}/sets"
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, content binary, bands array<long>, "
              "bits array<long>, shingles array<long>")
    (docs.select("doc_id", "text").mapInArrow(describe, schema).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = spark.read.parquet(path)
    # Equal sets are one node, named by its first row.
    nodes = materialize(rows.where("n_shingles > 0").groupBy("content").agg(F.min("row").alias("node"), F.min("doc_id").alias("least")))
    sets = join_lookup(rows, nodes.select(F.col("node").alias("row")), "row", "left_semi")
    linked = set_links(sets.select("row", "n_shingles", "bands", "bits", "shingles"))
    grouped = materialize(nodes.join(linked, "node", "left").select("content", "least", F.coalesce("component", "node").alias("of")))
    names = grouped.groupBy("of").agg(F.min("least").alias("name"))
    named = grouped.join(names, "of").select("content", "name")
    found = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content")).join(
        named, "content", "left")
    component = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("name"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
