"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Documents with equal fingerprints are represented by their
smallest id, and Gray-order indexes find all matching pairs of distinct fingerprints.

The corpus is too large for a single index, so it is sharded. Two fingerprints at distance ``d``
agree on at least one of any ``d + 1`` disjoint bit masks, so each is sent to one shard per mask.
Masks use just enough bits to bound the shard size. Oversized shards, such as those from a very
large near-duplicate cluster, are split again on the bits that divide their members most evenly.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, getbit, lit

from linkloom.llm.corpus import deduplicate_by_doc_id, exclude_documents
from linkloom.llm.gray_index import GrayIndex
from linkloom.llm.linkage import find_component_roots
from linkloom.llm.ragged import RaggedArray
from linkloom.llm.tasks import Columns, map_groups, map_texts
from linkloom.llm.words import split_words
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize, measure, release

_BITS = 64
_BITS_OF_BYTES = np.arange(256)[:, None] >> np.arange(8) & 1

# Above this distance, a shard that fits in one task may not have a varying bit for every mask.
_MAX_DISTANCE = 12


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming ``distance`` for a match.

    Text is split on ASCII whitespace, and A to Z are lowercased. Shingles are joined by single
    spaces and hashed by XXH64 with ``seed``. Repeated shingles count each time, and a text with
    fewer than ``shingle_words`` words is one shingle. A bit is set if over half of the hashes have
    it set, so ties and texts without words give 0. ``shard_size`` limits the number of fingerprints
    per index and does not affect results.
    """

    distance: int = 3
    shingle_words: int = 3
    seed: int = 42
    shard_size: int = 16_384

    def __post_init__(self):
        if not 0 <= self.distance <= _MAX_DISTANCE or self.shingle_words < 1:
            raise ValueError(
                f"distance must be 0 to {_MAX_DISTANCE}, and a shingle needs a word"
            )
        if self.shard_size < 2**self.distance:
            raise ValueError("a shard must hold at least 2 ** distance fingerprints")


def compute_simhashes(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` per row, including null and duplicate ids."""
    return map_texts(docs, partial(_compute_fingerprints, simhash), "fingerprint long")


def find_simhash_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Null and empty texts have fingerprint zero, which is matched like any other. Rows with a null id
    are dropped, and duplicate ids count once. Each shard emits at most one edge per member, so the
    cost of a large near-duplicate cluster is linear in its size rather than quadratic.
    """
    classes = _group_by_fingerprint(docs, simhash)
    edges = _search_shards(
        classes, simhash, _find_shard_components, "src long, dst long"
    )
    roots = find_component_roots(edges).toDF("root", "class_id")
    release(edges)
    return skew_safe_join(classes, roots, "class_id", "left").selectExpr(
        "doc_id", "fingerprint", "nvl(root, class_id) AS component_id"
    )


def find_simhash_pairs(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> tuple[DataFrame, DataFrame]:
    """Return the classes of documents with equal fingerprints, and all matching class pairs.

    The first DataFrame has ``doc_id``, ``fingerprint`` and ``class_id``, the class's smallest id.
    The second has class ids ``src < dst`` and their Hamming ``distance``. Nulls, empty texts and
    duplicate ids are handled as in :func:`find_simhash_groups`, which is cheaper if only groups
    are needed.
    """
    classes = _group_by_fingerprint(docs, simhash)
    pairs = _search_shards(
        classes, simhash, _find_shard_pairs, "src long, dst long, distance int"
    )
    return classes, pairs.distinct()


def drop_simhash_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_simhash_groups` group, unchanged."""
    df = deduplicate_by_doc_id(docs)
    return exclude_documents(
        df, find_simhash_groups(df, simhash).where("doc_id <> component_id")
    )


def _group_by_fingerprint(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprints = materialize(compute_simhashes(deduplicate_by_doc_id(docs), simhash))
    class_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id")
    )
    classes = materialize(skew_safe_join(fingerprints, class_ids, "fingerprint"))
    release(fingerprints)
    return classes


def _search_shards(
    classes: DataFrame,
    simhash: SimHash,
    search_fn: Callable[[int, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Assign each class's representative to shards, and apply ``search_fn`` to each shard."""
    pending = classes.where("doc_id = class_id").selectExpr(
        "doc_id", "fingerprint", "0L AS shard"
    )
    split = _choose_split_masks(pending, simhash).first()
    pending = pending.withColumn(
        "masks", lit(split.masks if split else []).cast("array<long>")
    )
    temp_tables, shards = [], []
    while True:
        exploded = pending.selectExpr(
            "doc_id", "fingerprint", "shard", "explode(masks) AS mask"
        )
        shard = expr("xxhash64(shard, mask, fingerprint & mask)")
        sharded = materialize(exploded.withColumn("shard", shard).drop("mask"))
        sizes = (
            sharded.groupBy("shard").count().where(col("count") > simhash.shard_size)
        )
        oversized, metrics = measure(sizes, size="count(*)")
        temp_tables += [sharded, oversized]
        shards.append(skew_safe_join(sharded, oversized, "shard", "left_anti"))
        if not metrics["size"]:
            break
        members = skew_safe_join(sharded, oversized, "shard", "left_semi")
        pending = skew_safe_join(
            members, _choose_split_masks(members, simhash), "shard"
        )
    search = partial(search_fn, simhash.distance)
    edges = materialize(
        map_groups(reduce(DataFrame.union, shards), "shard", search, schema)
    )
    release(*temp_tables)
    return edges


def _choose_split_masks(members: DataFrame, simhash: SimHash) -> DataFrame:
    """Choose the disjoint bit ``masks`` used to split each ``shard`` with multiple members.

    Bits are assigned to masks round-robin, most balanced first. A mask grows until the expected
    size of its largest partition is at most half of ``shard_size`` and 1/8 of the parent shard.
    """
    ones = [F.sum(getbit("fingerprint", lit(bit))) for bit in range(_BITS)]
    stats = members.groupBy("shard").agg(
        count("*").alias("n"), array(ones).alias("ones")
    )
    bit_skew = "transform(ones, (own, bit) -> struct(greatest(own, n - own) / n AS share, bit))"
    masks = f"""transform(sequence(0, {simhash.distance}), turn -> aggregate(
        filter(bits, (bit, place) -> place % {simhash.distance + 1} = turn),
        struct(0L AS mask, double(n) AS largest),
        (cut, next) -> if(cut.largest <= least({simhash.shard_size} / 2, n / 8), cut, struct(
            cut.mask | shiftleft(1L, next.bit) AS mask, cut.largest * next.share AS largest)),
        cut -> cut.mask))"""
    ranked = stats.where("n > 1").selectExpr(
        "shard", "n", f"sort_array({bit_skew}) AS bits"
    )
    return ranked.selectExpr("shard", f"{masks} AS masks")


def _compute_fingerprints(simhash: SimHash, texts: pa.Array) -> Columns:
    hashes = _hash_shingles(simhash, texts)
    bin_offsets = hashes.each(np.arange(len(hashes)) * 256)
    majority_bits = []
    for byte in hashes.values.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        majority_bits.append(2 * (counts @ _BITS_OF_BYTES) > hashes.lengths[:, None])
    return {
        "fingerprint": np.packbits(np.hstack(majority_bits), bitorder="little").view(
            "<i8"
        )
    }


def _hash_shingles(simhash: SimHash, texts: pa.Array) -> RaggedArray:
    """Hash each text's shingles by slicing a single buffer of space-terminated words."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    padded_vocab = RaggedArray.from_binary(vocabulary).padded(1, ord(" ")).to_binary()
    buffer = RaggedArray.from_binary(padded_vocab.take(words.values))
    widths = np.minimum(words.lengths, simhash.shingle_words)
    counts = words.lengths - np.maximum(widths - 1, 0)
    starts = RaggedArray.gather(buffer.bounds, words.starts, counts)
    ends = RaggedArray.gather(buffer.bounds, words.starts + widths, counts).values - 1
    shingles = map(
        buffer.values.tobytes().__getitem__, map(slice, starts.values.data, ends.data)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(simhash.seed))
    return starts.with_values(np.fromiter(hashes, "<u8", len(ends)))


def _build_shard_index(shard: pa.Table) -> tuple[np.ndarray, GrayIndex]:
    shard = shard.sort_by("doc_id")
    return shard["doc_id"].to_numpy(), GrayIndex(
        shard["fingerprint"].to_numpy().view(np.uint64)
    )


def _find_shard_pairs(distance: int, shard: pa.Table) -> Columns:
    ids, index = _build_shard_index(shard)
    left, right, distances = np.hstack(
        [np.empty((3, 0), np.int64), *index.close_pairs(distance)]
    )
    src, dst = ids[np.sort([left, right], axis=0)]
    return {"src": src, "dst": dst, "distance": distances}


def _find_shard_components(distance: int, shard: pa.Table) -> Columns:
    """Link each member to the smallest id in its connected component within the shard."""
    ids, index = _build_shard_index(shard)
    roots = np.arange(len(ids))
    for left, right, _ in index.close_pairs(distance):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = ids[roots] < ids
    return {"src": ids[roots[is_non_root]], "dst": ids[is_non_root]}
