"""Group documents whose word shingles nearly coincide, with b-bit MinHash.

1. One pass over the texts makes a sketch per document: the size and a 128-bit
   fingerprint of its shingle set, band keys of five minima each, and the
   two low bits of 128 minima packed into four words.
2. Documents with equal shingle sets form one class, so a thousand copies cost
   one row from here on.
3. Classes that share a band key meet in a bucket.  Each compares its packed
   bits with the bucket's smallest member; a count of equal bits, corrected
   for chance, estimates the similarity.  Pairs that may reach the threshold
   are confirmed on the full shingle sets of their texts.
4. Where a bucket still holds several groups, all its members are compared on
   their full shingle sets, block by block as matrix products.  No link between
   groups is missed, and only those that join groups leave a task.
5. Connected components of the confirmed links are the groups.

With 20 bands a pair at similarity 0.85 shares no band key with a chance of 8 in a million;
the cut on the estimate lies five standard deviations below the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.components import connected_components
from cohortlens.llm.hashing import Texts, mix, range_sums, repeats_in_text, slices, window_hashes
from cohortlens.session import checkpoint_dir

# Shingles in a block of documents that are compared at once.
BLOCK_SHINGLES = 1 << 16
MINIMA, BANDS, BAND_ROWS, KEPT_BITS = 128, 20, 5, 2
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64) | np.uint64(1)
SIGNATURE = [f"_bits{k}" for k in range(KEPT_BITS * MINIMA // 64)]


def _shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and each text's first one.

    A text with fewer words than ``width`` has its whole word sequence as one.
    """
    starts, ends, first = texts.words()
    words, count = texts.hashes(starts, ends), np.diff(first)
    at, hashes = window_hashes(words, first, width)
    owner = np.repeat(np.arange(len(texts)), count)[at]
    short = np.flatnonzero((count > 0) & (count < width))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        longer = count[short] > k
        whole[longer] = mix(whole[longer] + words[first[short[longer]] + k])
    hashes, owner = np.concatenate((hashes, whole)), np.concatenate((owner, short))
    _, distinct = repeats_in_text(hashes, owner)
    hashes, owner = hashes[distinct], owner[distinct]
    if len(short):
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sketch(texts: Texts, width: int, n_bands: int) -> dict[str, np.ndarray]:
    hashes, first = _shingles(texts, width)
    size = np.diff(first)
    filled = size > 0
    minima = np.zeros((MINIMA, int(filled.sum())), np.uint64)
    for k in range(MINIMA if filled.any() else 0):
        minima[k] = np.minimum.reduceat((hashes ^ _SEEDS[0, k]) * _SEEDS[1, k], first[:-1][filled])
    bands = np.zeros((len(texts), n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(minima.shape[1], band, np.uint64)
        for row in minima[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = mix(key ^ row)
        bands[filled, band] = key
    mixed = mix(minima)
    signature = np.zeros((len(texts), len(SIGNATURE)), np.uint64)
    places = np.arange(64, dtype=np.uint64)[:, None]
    for word in range(len(SIGNATURE)):
        bit, part = divmod(word, MINIMA // 64)
        bits = (mixed[part * 64:(part + 1) * 64] >> np.uint64(bit)) & np.uint64(1)
        signature[filled, word] = (bits << places).sum(axis=0, dtype=np.uint64)
    return {"n_shingles": size, "set_a": range_sums(mix(hashes), first),
            "set_b": range_sums(mix(hashes ^ np.uint64(_SEEDS[1, 0])), first),
            "bands": bands, **{name: signature[:, k] for k, name in enumerate(SIGNATURE)}}


def _sketcher(width: int, n_bands: int):
    fields = ["n_shingles", "set_a", "set_b", *SIGNATURE]
    kind = T.StructType([*(T.StructField(name, T.LongType()) for name in fields),
                         T.StructField("bands", T.ArrayType(T.LongType()))])

    @F.arrow_udf(kind)
    def sketch(texts: pa.Array) -> pa.Array:
        parts = [_sketch(Texts(part, lower=True), width, n_bands) for part in slices(texts)]
        columns = [pa.array(np.concatenate([p[name].view(np.int64) for p in parts]) if parts else [], pa.int64())
                   for name in fields]
        bands = np.concatenate([p["bands"] for p in parts]).view(np.int64).ravel() if parts else []
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_bands
        return pa.StructArray.from_arrays(
            [*columns, pa.ListArray.from_arrays(offsets, pa.array(bands, pa.int64()))], names=[*fields, "bands"])
    return sketch


def _confirmer(width: int, threshold_percent: int):
    @F.arrow_udf(T.BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out, sets = [], {}
        for a, b in zip(left, right):
            pair = []
            for text in (a.as_py(), b.as_py()):
                if text not in sets:
                    if len(sets) > 64:
                        sets.clear()
                    sets[text] = np.sort(_shingles(Texts(pa.array([text], pa.large_string()), lower=True), width)[0])
                pair.append(sets[text])
            shared = len(np.intersect1d(*pair, assume_unique=True))
            out.append(100 * shared >= threshold_percent * (len(pair[0]) + len(pair[1]) - shared))
        return pa.array(out, pa.bool_())
    return similar


def _estimate(left: str, right: str) -> Column:
    """Similarity from the packed bits: equal values, less those equal by chance."""
    differing = []
    for part in range(MINIMA // 64):
        planes = [F.col(f"{left}.{SIGNATURE[bit * MINIMA // 64 + part]}").bitwiseXOR(
            F.col(f"{right}.{SIGNATURE[bit * MINIMA // 64 + part]}")) for bit in range(KEPT_BITS)]
        differing.append(F.bit_count(planes[0].bitwiseOR(planes[1])))
    chance = 2.0 ** -KEPT_BITS
    return (1 - (differing[0] + differing[1]) / MINIMA - chance) / (1 - chance)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold_percent: int = 85, width: int = 5, bands: int = BANDS) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least the threshold.

    Words are runs without white space with A-Z lower-cased; a document's set
    holds its distinct runs of ``width`` words, or its whole word sequence if
    it has fewer.  More ``bands`` (25 at most) miss fewer pairs of a lower
    threshold.  Returns one row per row of ``docs``: the id, ``n_shingles``
    (set size), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (the document that stands for its group).

    Documents without words link with nothing.  Rows that share an id count as
    one document: what one of them links to, all do.  Rows without an id link
    with nothing, have no component and are kept.
    """
    if not 0 < bands <= MINIMA // BAND_ROWS:
        raise ValueError(f"bands must be from 1 to {MINIMA // BAND_ROWS}")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    sketches = texts.select("_id", _sketcher(width, bands)("_text").alias("_s")).select("_id", "_s.*").checkpoint()
    sets = ["set_a", "set_b", "n_shingles"]
    classes = (sketches.where("n_shingles > 0 AND _id IS NOT NULL")
               .groupBy(*sets).agg(F.min("_id").alias("node"), F.first("bands").alias("bands"),
                                   *(F.first(name).alias(name) for name in SIGNATURE)))

    rows = classes.select("node", *SIGNATURE, F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("node").alias("leader")).where("_n > 1")
    buckets = rows.join(shared.select("bucket", "leader"), "bucket").checkpoint()

    # Five standard deviations of the estimate below the threshold.
    least = threshold_percent / 100
    match = 2.0 ** -KEPT_BITS + (1 - 2.0 ** -KEPT_BITS) * least
    cut = least - 5 * (match * (1 - match) / MINIMA) ** 0.5 / (1 - 2.0 ** -KEPT_BITS)

    leaders = buckets.where("node = leader")
    near = (buckets.alias("a").join(leaders.alias("b"), F.col("a.bucket") == F.col("b.bucket"))
            .where((F.col("a.node") != F.col("b.node")) & (_estimate("a", "b") >= cut))
            .select(F.col("b.node").alias("low"), F.col("a.node").alias("high")).distinct())
    similar = _confirmer(width, threshold_percent)
    first = _confirmed(near, texts, similar).checkpoint()
    groups = connected_components(first.where("linked").select("low", "high"))

    # Buckets that still hold several groups.
    grouped = (buckets.select("bucket", "node").join(groups, "node", "left")
               .select("bucket", "node", F.coalesce("component", "node").alias("group")))
    mixed = (grouped.groupBy("bucket").agg(F.min("group").alias("_a"), F.max("group").alias("_b"))
             .where("_a <> _b").select("bucket"))
    crowd = grouped.join(mixed, "bucket").checkpoint()
    second = _links_between_groups(crowd, texts, width, threshold_percent).checkpoint()
    if not second.isEmpty():
        groups = connected_components(first.where("linked").select("low", "high").union(second))

    found = classes.select(*sets, "node").join(groups, "node", "left").select(
        *sets, F.coalesce("component", "node").alias("component_id"))
    by_row = sketches.select("_id", *sets).join(found, sets, "left")
    component = F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id"))
    return by_row.select(F.col("_id").alias(id_col), F.col("n_shingles"), component.alias("component_id"),
                         F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each id; any text of a repeated id will do, but it must be one."""
    return texts.join(ids.distinct(), "_id", "left_semi").groupBy("_id").agg(F.max("_text").alias("_text"))


def _links_between_groups(crowd: DataFrame, texts: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """Links that join the groups within a bucket, from full shingle sets.

    ``crowd`` has ``bucket``, ``node`` and ``group``.  A bucket's members are
    dealt into blocks of about ``BLOCK_SHINGLES``, and each two blocks meet in
    one tile.  A tile compares all its members at once and returns no more
    links than it takes to connect them.
    """
    shingles, connect = _shingle_lister(width), _connector(threshold_percent)
    sets = _texts_of(texts, crowd.select(F.col("node").alias("_id"))).select(
        F.col("_id").alias("node"), shingles("_text").alias("shingles"))
    members = crowd.join(sets, "node").checkpoint()
    loads = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("_blocks"))
    dealt = members.join(loads, "bucket").withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    tiles = met.groupBy("bucket", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("group").alias("groups"),
        F.collect_list("shingles").alias("sets"))
    pairs = tiles.select("nodes", F.explode(connect("groups", "sets")).alias("_p"))
    one, other = (F.element_at("nodes", F.col(f"_p.{side}") + 1) for side in ("a", "b"))
    return pairs.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high")).distinct()


def _shingle_lister(width: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for part in slices(texts):
            hashes, first = _shingles(Texts(part, lower=True), width)
            parts.append(pa.ListArray.from_arrays(first.astype(np.int32), pa.array(hashes.view(np.int64))))
        return pa.concat_arrays(parts)
    return shingles


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, by products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times[column] > 1
    owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared.astype(np.int64)


def _connector(threshold_percent: int):
    kind = T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]))

    @F.arrow_udf(kind)
    def connect(groups: pa.Array, sets: pa.Array) -> pa.Array:
        out = []
        for group, members in zip(groups, sets):
            root = np.unique(group.values.to_numpy(zero_copy_only=False), return_inverse=True)[1]
            hashes = [s.values.to_numpy(zero_copy_only=False) for s in members.values]
            size, shared = np.array([len(h) for h in hashes]), shared_counts(hashes)
            linked = np.triu(100 * shared >= threshold_percent * (size[:, None] + size - shared), 1)
            links = []
            for a, b in np.argwhere(linked & (root[:, None] != root)):
                if root[a] != root[b]:
                    root[root == root[b]] = root[a]
                    links.append({"a": int(a), "b": int(b)})
            out.append(links)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))
    return connect


def _confirmed(pairs: DataFrame, texts: DataFrame, similar) -> DataFrame:
    """Add ``linked``: whether the full shingle sets of a pair reach the threshold."""
    pairs = pairs.checkpoint()
    known = _texts_of(texts, pairs.select(F.explode(F.array("low", "high")).alias("_id"))).checkpoint()
    return (pairs.join(known.select(F.col("_id").alias("low"), F.col("_text").alias("_low")), "low")
            .join(known.select(F.col("_id").alias("high"), F.col("_text").alias("_high")), "high")
            .select("low", "high", similar("_low", "_high").alias("linked")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by word shingles that agree to at least 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
