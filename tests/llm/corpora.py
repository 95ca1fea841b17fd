"""Synthetic test corpora of random words with injected duplicates and edge cases."""

import random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "key",
    "spans",
    "count",
    "label",
    "score",
    "features",
    "fingerprint",
    "start",
    "offset",
    "token_ids",
    "component_id",
    "kept",
    "part",
    "dotted.name",
)
SYLLABLES = ("an", "ber", "ció", "do", "ein", "fa", "gu", "he", "ing", "ka", "가", "람")
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "One",
    " one ",
    "two words",
    "two  words\n",
    "a b c d",
    "a b c d e",
    "a a a a a",
    "a a a a a a a",
    "É é",
    "é é",
    "no\N{NO-BREAK SPACE}break",
    "\N{IDEOGRAPHIC SPACE} wide\x85 \x1c gaps \N{EM SPACE}  x",
    "\0",
    "🙂 é ́ ΟΔΟΣ İ",
    "it's 12,345.6 I'll 's",
    "<|endoftext|> a<|startoftext|>b",
    "x" * 9000,
    "ab" * 4000 + "  \n\n ",
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random words each replaced by zero to two new words."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = generate_words(rng, rng.randint(0, 2))
    return edited


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(30, 150))
    all_caps = " ".join(f"{word.upper()}!!" for word in words)
    pipe_delimited = " | ".join(words)
    return rng.choice(
        [all_caps, pipe_delimited, " ".join(words[:2] * 40), "$$$ ".join(words)]
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows with exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(7)
    word_lists = [generate_words(rng, rng.randint(1, 150)) for _ in range(60)]
    for _ in range(12):
        original = generate_words(rng, rng.randint(20, 200))
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, 6))
            for _ in range(rng.randint(2, 7))
        ]
    variant = generate_words(rng, 100)
    word_lists += [variant := apply_random_edits(rng, variant, 2) for _ in range(8)]
    passage = generate_words(rng, 130)
    for length in (15, 33, 49, 49, 50, 51, 64, 99, 130, 130):
        word_lists.append(
            [
                *generate_words(rng, 9),
                *passage[:length],
                *generate_words(rng, 1),
                *passage[-length:],
            ]
        )
    word_lists += [
        passage[:50],
        passage[:60] * 3,
        generate_words(rng, 55) * 2,
        long_doc := generate_words(rng, 12_000),
    ]
    word_lists.append(apply_random_edits(rng, long_doc, 40))
    texts = [rng.choice([" ", " ", "\n", " \t"]).join(words) for words in word_lists]
    texts += [*EDGE_CASE_TEXTS, *[texts[3]] * 40, texts[70].upper()]
    rng.shuffle(texts)
    rows = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-50, 5000), len(texts))], texts)
    )
    return [
        *rows,
        rows[5],
        (rows[6][0], "another text"),
        (rows[7][0], None),
        (None, texts[8]),
    ]


def deduplicate_by_id(rows) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns whose names collide with internal ones."""
    columns = {
        "text": pa.array([text for _, text in rows], pa.string()),
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
    }
    extra_values = pa.array(
        [text and f"extra {doc_id}" for doc_id, text in rows], pa.string()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, extra_values))
    )


def check_columns_and_collect_texts(docs_df) -> dict[int, str]:
    """Assert that a filter preserved the :func:`create_documents_df` columns and return texts by ID."""
    assert docs_df.columns == ["text", "doc_id", *CONFLICTING_COLUMNS]
    rows = docs_df.collect()
    for text, doc_id, *extra_values in rows:
        assert not text or set(extra_values) == {f"extra {doc_id}"}
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.text or "" for row in rows}
