"""Bottom-k text fingerprints, computed and compared with built-in Spark functions.

A fingerprint is a sorted array of the ``size`` smallest distinct hashes of a text's word shingles.
It is a uniform sample of the shingles. The bottom-k hashes of a union are contained in the bottom-k
hashes of its inputs, so merging is lossless. Estimates are exact for texts with fewer than ``size``
shingles; otherwise the error is about ``1 / sqrt(size)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    lead,
    lit,
    lower,
    nvl,
    reverse,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions.arrays import let
from linkloom.llm.corpus import WHITE_SPACE, select_texts, deduplicate_by_doc_id
from linkloom.llm.succession import with_next_text

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Build, merge and compare fingerprints. They are compatible only if their settings match.

    Text is lowercased and split into words on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields one shingle, and a null or blank text has an empty fingerprint.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError("a fingerprint needs two hashes, and a shingle one word")

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of a complete text."""
        return self._smallest(
            let(_hash_words(text), lambda words: self._shingles(words, True))
        )

    def merge(self, *fingerprints: Column) -> Column:
        """Merge ``fingerprints`` into the fingerprint of their union, ignoring nulls."""
        return self._smallest(flatten(array_compact(array(*fingerprints))))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two fingerprints; 1 if both are empty."""
        common = F.size(array_intersect(left, right))
        sampled = self._sampled(left, right) + self._sampled(right, left)
        return let(common, lambda n: nvl(try_divide(n, sampled - n), lit(1.0)))

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of ``query`` shingles found in ``target``; 1 if ``query`` is empty.

        Returns null if ``target`` is so much longer that its sampled range has no ``query`` hashes.
        """
        ratio = try_divide(
            F.size(array_intersect(query, target)), self._sampled(query, target)
        )
        return when(F.size(query) == 0, 1.0).otherwise(ratio)

    def distinct_shingles(self, fingerprint: Column) -> Column:
        """Estimate the distinct shingle count with the k-minimum values (KMV) estimator."""
        estimate = (self.size - 1) * float(_MAX_HASH) / get(fingerprint, self.size - 1)
        return nvl(estimate, F.size(fingerprint).cast("double"))

    def of_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``distinct_shingles`` for every row.

        Rows with null or duplicate ids are kept.
        """
        df = select_texts(docs).select(
            "doc_id", self.of(col("text")).alias("fingerprint")
        )
        return df.withColumn(
            "distinct_shingles", self.distinct_shingles(col("fingerprint"))
        )

    def of_parts(self, parts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``fingerprint`` for documents whose ``text`` spans multiple rows.

        Parts must be split on word boundaries and are ordered by ``part``, nulls first. Each is
        sketched independently; only its leading and trailing words are used to build the shingles
        that span adjacent parts. The result equals the fingerprint of the full text. Duplicate
        rows count once, null text is treated as empty, and a null id is a valid document key.
        """
        overlap = self.shingle_words - 1
        words = col("words")
        hashed = parts.select("doc_id", "part", _hash_words(col("text")).alias("words"))
        sketched = hashed.select(
            "doc_id",
            "part",
            F.size(words).alias("n_words"),
            F.slice(words, 1, overlap).alias("head"),
            _take_last(words, overlap).alias("tail"),
            self._smallest(self._shingles(words, False)).alias("inside"),
        )
        window = Window.partitionBy("doc_id", expr("n_words > 0")).orderBy(
            "part", "head"
        )
        tails = collect_list("tail").over(window.rowsBetween(-self.shingle_words, -1))
        with_context = sketched.distinct().withColumns(
            {
                "before": _take_last(flatten(tails), overlap),
                "is_last": lead("n_words").over(window).isNull(),
            }
        )
        is_full_text = expr(
            f"is_last AND size(before) + n_words < {self.shingle_words}"
        )
        boundary_hashes = let(
            concat("before", "head"), lambda x: self._shingles(x, is_full_text)
        )
        merged = self.merge(col("inside"), boundary_hashes).alias("fingerprint")
        return self.merge_by(with_context.select("doc_id", merged), "doc_id")

    def merge_by(self, df: DataFrame, key: str) -> DataFrame:
        """Merge the ``fingerprint`` column by ``key`` (e.g. a source), including the null key.

        Each task keeps only a group's smallest hashes before the final merge, so very large
        groups are supported.
        """
        hashes = df.select(
            df[key].alias("key"), explode_outer("fingerprint").alias("hash")
        )
        rank = expr("row_number() OVER (PARTITION BY key ORDER BY hash NULLS LAST)")
        bottom_k = (
            hashes.distinct().withColumn("place", rank).where(col("place") <= self.size)
        )
        merged = bottom_k.groupBy("key").agg(sort_array(collect_list("hash")))
        return merged.toDF(key, "fingerprint")

    def compare_versions(
        self, df: DataFrame, base: str, others: Sequence[str]
    ) -> DataFrame:
        """Fingerprint multiple text columns and compare ``base`` with each of ``others``.

        Adds or replaces ``NAME_fingerprint`` and ``NAME_shingles`` for each of these columns.
        Each of ``others`` also gets ``NAME_resemblance`` and ``NAME_containment``, the fraction
        of the base shingles that it retains.
        """
        names = {name: f"{name}_fingerprint" for name in (base, *others)}
        sketched = df.withColumns(
            {alias: self.of(df[name]) for name, alias in names.items()}
        )
        sketches = {name: col(alias) for name, alias in names.items()}
        metrics = {
            f"{name}_shingles": self.distinct_shingles(sketches[name]) for name in names
        }
        for name in others:
            metrics[f"{name}_resemblance"] = self.resemblance(
                sketches[base], sketches[name]
            )
            metrics[f"{name}_containment"] = self.containment(
                sketches[base], sketches[name]
            )
        return sketched.withColumns(metrics)

    def compare_with_next(self, docs: DataFrame) -> DataFrame:
        """Compare each document with the next in id order, e.g. successive crawls of a page.

        Returns ``doc_id``, ``text``, ``fingerprint``, ``next_text``, ``next_fingerprint`` and
        ``next_resemblance``. Each text is sketched once. The last id wraps around to the first.
        Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        paired = with_next_text(
            select_texts(deduplicate_by_doc_id(docs)), fingerprint=self.of(col("text"))
        )
        fingerprints = col("fingerprint"), col("next_fingerprint")
        return paired.withColumn("next_resemblance", self.resemblance(*fingerprints))

    def _shingles(self, words: Column, is_full_text: Column | bool) -> Column:
        """Hash all shingles. An input shorter than a shingle yields one only if it is a full text."""

        def hash_shingle(start: Column) -> Column:
            word_hashes = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*word_hashes), 1)

        last_start = F.size(words) - self.shingle_words
        has_shingles = (last_start >= 0) | ((F.size(words) > 0) & is_full_text)
        starts = when(has_shingles, sequence(lit(0), greatest(last_start, lit(0))))
        return transform(starts.otherwise(array()), hash_shingle)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.size)

    def _sampled(self, fingerprint: Column, other: Column) -> Column:
        """Count the hashes in ``fingerprint`` within the range that ``other`` fully covers."""
        upper_bound = nvl(get(other, self.size - 1), lit(_MAX_HASH))
        return F.size(F.filter(fingerprint, lambda value: value <= upper_bound))


def to_hex(fingerprint: Column) -> Column:
    """Serialize a fingerprint as space-separated hexadecimal hashes."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), " ")


def from_hex(text: Column) -> Column:
    """Parse a fingerprint serialized by :func:`to_hex`."""
    hex_values = array_remove(split(text, " "), "")
    return transform(hex_values, lambda value: conv(value, 16, 10).cast("long"))


def _hash_words(text: Column) -> Column:
    words = split(lower(coalesce(text.cast("string"), lit(""))), f"[{WHITE_SPACE}]+")
    return transform(array_remove(words, ""), lambda word: xxhash64(word))


def _take_last(values: Column, count: int) -> Column:
    return reverse(F.slice(reverse(values), 1, count))
