"""Unsupervised, corpus-based stemming for matching inflected forms and compounds.

Needs no dictionary and works for any language that appends particles to words. A suffix is a
particle if stripping it leaves a common word far more often than stripping other suffixes does.
A word is a compound if it splits into parts whose geometric mean frequency exceeds its own.
Everything is computed with self-joins on the vocabulary, and stems, parts and particles may have
any length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize
from linkloom.search.compounds import find_best_splits

_LETTERS_PATTERN = r"r'^\p{L}++$'"


def find_particles(
    words: DataFrame, min_stems: int = 5, min_margin: float = 0.3
) -> DataFrame:
    """Return each particle in a vocabulary as ``ending``, with ``n_stems`` and ``share``.

    A word yields a stem if it is at least as frequent with the suffix removed. ``share`` is the
    fraction of words with that suffix that yield one. It must exceed the baseline from the other
    suffixes' mean share by at least ``min_margin * (1 - baseline)``. Shorter stems are more likely
    to be words by chance, so only splits with the same stem and suffix byte lengths are compared.
    """
    splits = _split_head_tail(words, "term", _lengths(words, "term")).where(
        f"tail RLIKE {_LETTERS_PATTERN}"
    )
    heads = words.selectExpr("term AS head", "frequency AS head_frequency")
    sizes = expr("struct(octet_length(head), octet_length(tail)) AS sizes")
    n_stems_sql = "count_if(head_frequency >= frequency)"
    suffixes = (
        skew_safe_join(splits, heads, "head", "left")
        .groupBy(expr("tail AS ending"), sizes)
        .agg(
            expr(f"{n_stems_sql} AS n_stems"),
            expr(f"{n_stems_sql} / count(*) AS share"),
        )
    )
    stats_by_size = suffixes.groupBy("sizes").agg(
        expr("sum(share) AS shares"), expr("count(*) AS n")
    )
    # A suffix counts as zero in its own baseline, since a small group may contain only particles.
    baseline = expr("(shares - share) / n")
    candidates = skew_safe_join(
        suffixes.where(col("n_stems") >= min_stems), stats_by_size, "sizes"
    )
    particles = candidates.where(col("share") >= baseline + min_margin * (1 - baseline))
    return particles.groupBy("ending").agg(
        expr("sum(n_stems) AS n_stems"), expr("max(share) AS share")
    )


def vocabulary(postings: DataFrame) -> DataFrame:
    """Compute and materialize the corpus ``frequency`` of each ``term``."""
    return materialize(postings.groupBy("term").agg(expr("sum(tf) AS frequency")))


def stem_terms(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Return (``term``, ``stem``) pairs for distinct terms, given a corpus vocabulary.

    The longest particle is stripped from each term repeatedly. If the remainder is a compound,
    both it and its parts become stems, so a search for the full compound still ranks it first.
    Numbers are never split.

    Stems below the 10th percentile of word length are often a prefix of another word by chance.
    A particle is stripped from one only if its other forms are together at least as frequent as
    the form with that particle.
    """
    p10_sql = "percentile_disc(0.1) WITHIN GROUP (ORDER BY octet_length(term))"
    threshold_bytes = (
        words.where(f"term RLIKE {_LETTERS_PATTERN}")
        .selectExpr(f"int({p10_sql})")
        .first()[0]
        or 1
    )
    base_stems = materialize(_strip_particles(terms, words, threshold_bytes))
    alphabetic_stems = (
        base_stems.where(f"stem RLIKE {_LETTERS_PATTERN}")
        .selectExpr("stem AS term")
        .distinct()
    )
    compounds = find_best_splits(alphabetic_stems, words).withColumnRenamed(
        "term", "stem"
    )
    return base_stems.union(
        skew_safe_join(base_stems, compounds, "stem").selectExpr(
            "term", "explode(parts)"
        )
    )


def build_stem_index(postings: DataFrame, stems: DataFrame) -> DataFrame:
    """Return ``stem``, ``page_id`` and ``tf``, summed over all forms of the stem."""
    stemmed = skew_safe_join(postings, stems, "term")
    return stemmed.groupBy("stem", "page_id").agg(expr("sum(tf) AS tf"))


def _lengths(df: DataFrame, column: str) -> str:
    """Build a SQL array literal of the distinct string lengths in a column."""
    lengths = df.selectExpr(f"collect_set(length({column}))").first()[0]
    return f"cast(array({', '.join(map(str, lengths))}) AS array<int>)"


def _split_head_tail(df: DataFrame, column: str, lengths_sql: str) -> DataFrame:
    """Split words into ``head`` and ``tail`` at the given lengths only, so long words stay cheap."""
    splits = df.selectExpr(
        "*", f"explode(filter({lengths_sql}, n -> n < length({column}))) AS n"
    )
    split_exprs = f"left({column}, n) AS head", f"substring({column}, n + 1) AS tail"
    return splits.selectExpr(*df.columns, *split_exprs)


def _strip_particles(
    terms: DataFrame, words: DataFrame, threshold_bytes: int
) -> DataFrame:
    """Map each ``term`` to its ``stem``: find all particles at once, then strip them from the end."""
    particles = materialize(find_particles(words).select("ending"))
    lengths_sql = _lengths(particles, "ending")
    keyed_terms = terms.selectExpr("term", "unhex(md5(term)) AS key")
    substrings = (
        keyed_terms.selectExpr("key", "regexp_extract_all(term, '(?s).', 0) AS letters")
        .selectExpr("*", f"explode(filter({lengths_sql}, n -> n < size(letters))) AS n")
        .selectExpr("*", "explode(sequence(1, size(letters) - n)) AS kept")
        .selectExpr(
            "key",
            "kept",
            "kept + n AS whole",
            "array_join(slice(letters, kept + 1, n), '') AS ending",
            f"array_join(slice(letters, 1, least(kept, {threshold_bytes})), '') AS head",
        )
    )
    matches = skew_safe_join(substrings, particles, "ending", "left_semi")
    with_stem_freq = skew_safe_join(
        matches, _count_short_stems(words, particles, threshold_bytes), "head", "left"
    )
    forms = words.selectExpr("term AS form", "frequency AS own")
    with_form_freq = skew_safe_join(
        with_stem_freq.selectExpr("*", "concat(head, ending) AS form"),
        forms,
        "form",
        "left",
    )
    valid_splits = with_form_freq.where(
        f"octet_length(head) >= {threshold_bytes} OR family >= 2 * nvl(own, 0)"
    )
    sorted_splits = expr(
        "sort_array(collect_list(struct(-whole, kept, whole))) AS cuts"
    )
    stem_length_sql = "aggregate(cuts, length(term), (rest, cut) -> if(cut.whole = rest, cut.kept, rest))"
    term_splits = keyed_terms.join(
        valid_splits.groupBy("key").agg(sorted_splits), "key", "left"
    )
    return term_splits.selectExpr(
        "term", f"nvl(left(term, {stem_length_sql}), term) AS stem"
    )


def _count_short_stems(
    words: DataFrame, particles: DataFrame, threshold_bytes: int
) -> DataFrame:
    """Sum the frequency of each short ``head``, alone or with any one particle, as ``family``."""
    splits = _split_head_tail(
        words, "term", f"sequence(1, {threshold_bytes})"
    ).withColumnRenamed("tail", "ending")
    inflected = skew_safe_join(splits, particles, "ending", "left_semi").select(
        "head", "frequency"
    )
    forms = inflected.union(words).where(f"octet_length(head) < {threshold_bytes}")
    return forms.groupBy("head").agg(expr("sum(frequency) AS family"))
