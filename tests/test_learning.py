"""Tests for model training and label leakage. All text is synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from linkloom.learning import categories, missing_links, relevance
from linkloom.learning.ridge import LinearModel
from linkloom.search import indexes, retrieval, signals, stems
from linkloom.sources import schemas
from tests.support import assert_same_rows, create_df, collect_rows

NOUNS = ["가람", "나루", "다솜", "라온", "마루", "바다"]


def documents(spark, *texts):
    rows = [
        (page_id, "", text, 1.0, 1.0, 1.0, 1.0) for page_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, schemas.DOCUMENTS)


def create_inflected_corpus(spark):
    inflected = " ".join(
        noun + particle for noun in NOUNS for particle in ("은", "에서")
    )
    return documents(
        spark, " ".join(NOUNS * 5), inflected, "가람나루에서 2024", "새말은"
    )


def test_stemming_strips_particles_and_splits_compounds(spark):
    vocabulary_df = stems.vocabulary(indexes.term_index(create_inflected_corpus(spark)))
    assert {row[0] for row in collect_rows(stems.find_particles(vocabulary_df))} == {
        "은",
        "에서",
    }
    term_stems = collect_rows(
        stems.stem_terms(vocabulary_df.select("term"), vocabulary_df)
    )
    assert {stem for term, stem in term_stems if term == "가람나루에서"} == {
        "가람나루",
        "가람",
        "나루",
    }
    assert {("새말은", "새말"), ("2024", "2024"), ("바다", "바다")} <= set(term_stems)


def test_search_matches_inflection_absent_from_corpus(spark):
    corpus_df = create_inflected_corpus(spark)
    query_terms_df = retrieval.extract_query_terms(
        create_df(spark, [(1, "새말에서")], schemas.SEARCH_QUERIES)
    )
    hits_df = retrieval.search_by_stem(
        query_terms_df, indexes.term_index(corpus_df), signals.blend_signals(corpus_df)
    )
    assert collect_rows(hits_df.select("query_id", "page_id")) == [(1, 3)]


def test_stemming_handles_short_nouns_and_long_or_stacked_particles(spark):
    particles = ("은", "과", "에서", "부터", "이야말로")
    inflected = " ".join(
        noun + particle for noun in NOUNS[1:] for particle in particles
    )
    texts = (
        " ".join(NOUNS[1:] * 9),
        inflected,
        "책 책 책은",
        "가람",
        "사과 사과 사과은",
        "사",
    )
    postings_df, corpus_df = indexes.build_search_tables(
        documents(spark, *texts, "새말" + "은" * 50_000)
    )
    queries = ["책은", "책에서", "가람에서부터", "가람이야말로", "사과", "새말"]
    query_terms_df = retrieval.extract_query_terms(
        create_df(spark, enumerate(queries), schemas.SEARCH_QUERIES)
    )
    hits_df = retrieval.search_by_stem(query_terms_df, postings_df, corpus_df).select(
        "query_id", "page_id"
    )
    assert sorted(collect_rows(hits_df)) == list(enumerate([2, 2, 3, 3, 4, 6]))


def test_search_matches_compounds_with_short_or_many_parts(spark):
    two_syllable_words = [chr(0xB100 + 2 * n) + chr(0xB101 + 2 * n) for n in range(40)]
    texts = (
        "책 손 가방 사랑 공장 " * 3,
        "책가방",
        "손가방",
        "사랑가방공장",
        " ".join(two_syllable_words),
    )
    postings_df, corpus_df = indexes.build_search_tables(documents(spark, *texts))
    query_terms_df = retrieval.extract_query_terms(
        create_df(spark, enumerate(["가방", "책"]), schemas.SEARCH_QUERIES)
    )
    hits_df = retrieval.search_by_stem(query_terms_df, postings_df, corpus_df).select(
        "query_id", "page_id"
    )
    assert sorted(collect_rows(hits_df)) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
        (1, 1),
    ]


def test_fold_labels_do_not_leak_into_own_predictions(spark):
    features = [
        f"pmod(hash(id, '{name}'), 9) / 9 {name}"
        for name in relevance.RERANKING_FEATURES
    ]
    pairs_df = spark.range(200).selectExpr(
        "id % 20 query_id", "id page_id", "1 n_grades", *features
    )

    def collect_predictions(grade_expr: str) -> set[tuple]:
        predictions_df, _ = relevance.cross_validate(
            pairs_df.selectExpr("*", f"{grade_expr} AS mean_grade")
        )
        return set(collect_rows(predictions_df.select("fold", "page_id", "predicted")))

    changed = collect_predictions("3 * coverage") - collect_predictions(
        "if(query_id % 5 = 0, 0, 3 * coverage)"
    )
    assert {fold for fold, _, _ in changed} == {1, 2, 3, 4}


def test_category_seen_in_only_one_fold_is_not_predicted_for_that_fold(spark):
    labelled = {
        0: ("fish", "Sea"),
        1: ("oak", "Wood"),
        2: ("oak", "Wood"),
        3: ("sand", "Dune"),
    }
    texts = [(page_id, "", text) for page_id, (text, _) in labelled.items()]
    memberships = [(page_id, category) for page_id, (_, category) in labelled.items()]
    predictions_df = categories.predict_categories(
        create_df(spark, [*texts, (4, "", "fish"), (9, "", "")], schemas.TEXTS),
        create_df(spark, memberships, "page_id bigint, category string"),
        ["Wood", "Dune", "Sea"],
    )
    category_by_page = dict(collect_rows(predictions_df.select("page_id", "predicted")))
    assert category_by_page == {
        0: "Wood",
        1: "Wood",
        2: "Wood",
        3: "Wood",
        4: "Sea",
        9: "Wood",
    }


def create_category_articles(spark, num_articles: int):
    """Create articles in a single category, where the first mentions the title of the last."""
    texts = [f"T{num_articles - 1}"] + [""] * (num_articles - 1)
    rows = [
        (n, 0, f"T{n}", f"{text} [[Category:C]]", None) for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, schemas.PAGES)


def test_small_peer_shares_are_reported_exactly(spark):
    edges = [(1, 100), (1, 50), (2, 50), (3, 50), (4, 5), (5, 4)]
    suggestions_df = missing_links.suggest_links(
        create_category_articles(spark, 101), create_df(spark, edges, schemas.EDGES)
    )
    shares_df = suggestions_df.where("page_id = 0").select("target_id", "peer_share")
    assert_same_rows(shares_df, [(4, 0.01), (5, 0.01), (50, 0.03), (100, 0.01)])


@pytest.mark.parametrize("popularity", [0.7, -0.4])
def test_suggestions_match_brute_force_top_k_candidates(spark, monkeypatch, popularity):
    rng, pages = random.Random(4), range(400)
    page_categories = {
        page: {"All", *rng.sample("ABCDEFGH", page % 3)} for page in pages
    }
    mentions = {page: rng.choice(pages) for page in pages}
    edges = {
        (src, int(400 * rng.random() ** 2)) for src in pages for _ in range(src % 7)
    }
    edges = {
        (src, dst)
        for src, dst in edges | {(7, dst) for dst in range(250)}
        if src != dst
    }
    weights = {
        "is_mentioned": 1,
        "links_back": -1,
        "peer_share": 9,
        "target_linkers": popularity,
    }
    monkeypatch.setattr(missing_links, "_train", lambda *_: LinearModel(weights))
    link_counts = Counter(
        (category, dst) for src, dst in edges for category in page_categories[src]
    )
    category_sizes = Counter(sum(map(list, page_categories.values()), []))
    in_degrees = Counter(dst for _, dst in edges)
    expected = []
    for src in pages:
        candidates = []
        for dst in (dst for dst in pages if dst != src and (src, dst) not in edges):
            peer_share = max(
                link_counts[category, dst] / (category_sizes[category] - 1)
                for category in page_categories[src]
            )
            if any(features := [mentions[src] == dst, (dst, src) in edges, peer_share]):
                score = np.dot(
                    [*weights.values()], [*features, np.log(1 + in_degrees[dst])]
                )
                candidates.append((-round(score, 9), dst))
        expected += [
            (src, rank, dst) for rank, (_, dst) in enumerate(sorted(candidates)[:5], 1)
        ]
    category_tags = {
        page: "".join(f"[[Category:{category}]]" for category in page_categories[page])
        for page in pages
    }
    rows = [
        (page, 0, f"T{page}", f"T{mentions[page]} {category_tags[page]}", None)
        for page in pages
    ]
    graph_dfs = create_df(spark, rows, schemas.PAGES), create_df(
        spark, edges, schemas.EDGES
    )
    suggestions_df = missing_links.suggest_links(*graph_dfs)
    assert_same_rows(suggestions_df.select("page_id", "place", "target_id"), expected)


def test_duplicate_training_examples_are_aggregated_with_counts(spark, monkeypatch):
    pages, captured_rows = range(300), []
    edges = {(src, dst) for src in pages for dst in (src % 20, src % 3) if src != dst}
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    expected = Counter()
    for src, dst in permutations(pages, 2):
        label = int((src, dst) in edges)
        binary_features = ((src, dst) == (0, 299), (dst, src) in edges)
        if any(binary_features) or in_degrees[dst] - label > 1:
            log_degrees = np.log(
                [1 + out_degrees[src] - label, 1 + in_degrees[dst] - label]
            )
            expected[
                label, *binary_features, (in_degrees[dst] - label) / 299, *log_degrees
            ] += 1

    def fake_train(examples_df, _):
        captured_rows.extend(collect_rows(examples_df))
        return LinearModel({"peer_share": 1.0})

    monkeypatch.setattr(missing_links, "_train", fake_train)
    missing_links.suggest_links(
        create_category_articles(spark, 300), create_df(spark, edges, schemas.EDGES)
    )
    assert len(captured_rows) < expected.total() / 50
    assert_same_rows(
        captured_rows, [(*example, count) for example, count in expected.items()]
    )


def test_weighted_and_replicated_examples_train_same_model(spark, monkeypatch):
    rows = [(0, 0.0, 9000), (1, 0.0, 3), (0, 0.5, 2), (1, 0.5, 40), (1, 1.0, 10)]
    examples_df = create_df(
        spark, rows, "label int, peer_share double, copies bigint"
    ).coalesce(1)
    replicated_model = missing_links._train(examples_df, ["peer_share"])
    monkeypatch.setattr(missing_links, "_MIN_EXAMPLES_TO_WEIGH", 0)
    weighted_model = missing_links._train(examples_df, ["peer_share"])
    assert weighted_model.weights == pytest.approx(replicated_model.weights, rel=1e-3)


def test_bloom_filter_drops_non_title_ngrams_before_join(spark):
    ngrams_df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS run")
    candidates_df = missing_links._apply_title_bloom_filter(
        ngrams_df, ngrams_df.where("id < 1000"), 1000
    )
    assert (
        candidates_df.where("id < 1000").count() == 1000
        and candidates_df.count() < 1200
    )


def test_probability_is_null_when_model_cannot_be_trained(spark):
    suggestions_df = missing_links.suggest_links(
        create_category_articles(spark, 3), create_df(spark, [], schemas.EDGES)
    )
    assert collect_rows(
        suggestions_df.select("page_id", "target_id", "probability")
    ) == [(0, 2, None)]
