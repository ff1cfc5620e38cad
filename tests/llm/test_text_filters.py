"""Tests for license scanning, language identification and decontamination on synthetic text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm.alignment import align
from flowsieve.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from flowsieve.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from flowsieve.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.brute_force import edit_distance, local_alignment_score
from tests.llm.made_up import (
    SYLLABLES,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ITEM_SCHEMA = "item_id long, text string"


def test_license_scan_reports_spans_and_edit_distances(spark):
    texts = [
        "😀 Under the MIT\n-- Licence; ALL RIGHTS RESRVED",
        "GNU Lesser General Public License",
        "submit license plates, mit licenseholders",
        "ends with mit",
        "license starts this one, mit license mit license",
    ]
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(make_corpus(spark, enumerate(texts))).collect()
    }

    def get_matches(doc_id: int) -> list[tuple]:
        return [
            (m.label, texts[doc_id][m.start : m.stop], m.word, m.edits, m.is_nested)
            for m in rows_by_id[doc_id].matches
        ]

    assert get_matches(0) == [
        ("mit", "MIT\n-- Licence", 3, 1, False),
        ("proprietary", "ALL RIGHTS RESRVED", 5, 1, False),
    ]
    assert get_matches(1) == [
        ("lgpl", texts[1][4:], 1, 0, False),
        ("gpl", "General Public License", 2, 0, True),
    ]
    assert get_matches(2) == get_matches(3) == []
    assert get_matches(4) == [
        ("mit", "mit license", 4, 0, False),
        ("mit", "mit license", 6, 0, False),
    ]
    assert [rows_by_id[doc_id].n_words for doc_id in range(5)] == [8, 5, 5, 3, 8]


def test_seeded_search_finds_all_notices_within_max_edit_distance(spark):
    phrase = "general public license"
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "e", "x", " "]
            )
        texts.append(f"ab {''.join(chars)} c")
    for row in scan_licenses(
        make_corpus(spark, enumerate(texts)), [LicenseNotice("gpl", phrase, 3)]
    ).collect():
        words = texts[row.doc_id].split()
        spans = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        min_distance = min(edit_distance(span, phrase) for span in spans)
        assert [match.edits for match in row.matches] == [min_distance] * (
            min_distance <= 3
        ), texts[row.doc_id]


def test_license_scan_covers_full_text_of_edge_case_rows(spark):
    result = scan_licenses(make_corpus(spark, make_edge_case_rows())).collect()
    assert len(result) == len(make_edge_case_rows())
    assert [(row.doc_id, row.matches[0].word) for row in result if row.matches] == [
        (2**63 - 1, 45_003)
    ]
    assert {row.n_words for row in result if row.doc_id in (1, 2, 3)} == {0}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [
        (None, None, "ka"),
        (90, generate_text(90, 50), None),
        (91, "123", "digits"),
    ]
    return train_language_model(
        make_corpus(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_identifies_languages_and_shares_in_multilingual_text(spark, model):
    segments = {
        "ka": generate_text("a", 150),
        "ru": generate_text("b", 70, "ru"),
        "schr": generate_text("c", 30, "schr"),
    }
    texts = [
        " ".join(segments.values()),
        f"{generate_text('d', 200, 'ru')} kakita",
        generate_text("e", 2, "schr"),
    ]
    texts.append("日本語のテキスト " * 30)
    rows_by_id = {
        row.doc_id: row
        for row in identify_languages(
            make_corpus(spark, enumerate(texts)), model
        ).collect()
    }
    assert model.languages == ("ka", "ru", "schr")
    assert [component.lang for component in rows_by_id[0].mixture] == list(segments)
    expected_shares = [len(segment) / len(texts[0]) for segment in segments.values()]
    assert [component.share for component in rows_by_id[0].mixture] == pytest.approx(
        expected_shares, abs=0.03
    )
    assert (rows_by_id[0].lang_pred, rows_by_id[0].score) == (
        "ka",
        pytest.approx(expected_shares[0], abs=0.03),
    )
    # A single foreign word does not outweigh the penalty for adding a second language.
    assert [tuple(component) for component in rows_by_id[1].mixture] == [("ru", 1.0)]
    assert rows_by_id[2].lang_pred == "schr" and rows_by_id[2].score > 0.9
    assert (
        rows_by_id[3].mixture[0].lang == "und"
        and rows_by_id[3].lang_pred in model.languages
        and rows_by_id[3].score < 0.1
    )


def test_edge_case_rows_without_letters_have_undetermined_language(spark, model):
    docs_df = make_corpus(spark, [*make_edge_case_rows(), (7, "́́")])
    result = identify_languages(docs_df, model).collect()
    assert len(result) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in result
    )
    undetermined = [
        (row.doc_id, row.score, row.mixture) for row in result if row.lang_pred == "und"
    ]
    assert sort_rows(undetermined) == sort_rows(
        (doc_id, 0.0, []) for doc_id in (1, 2, 3, 6, 7, None)
    )

    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        [(None,), (4,), (4,), (4,), (2**63 - 1,)]
    )
    assert filter_by_language(docs_df, model, languages=["ru"]).isEmpty()


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = make_corpus(
        spark, [(1, "some words", None), (2, "42", None)], LABELLED_SCHEMA
    )
    model = train_language_model(docs_df)
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]


@settings(deadline=None, database=None, derandomize=True)
@given(
    item=st.lists(st.integers(0, 3), max_size=14),
    passage=st.lists(st.integers(0, 3), max_size=30),
)
def test_align_returns_optimal_score_and_span(item, passage):
    alignment = align(np.array(item), np.array(passage))
    best_score = local_alignment_score(item, passage)
    assert (alignment.score if alignment else 0) == best_score
    assert (
        not alignment
        or local_alignment_score(item, passage[alignment.start : alignment.stop])
        == best_score
    )


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    first_item = generate_text("first item", 40)
    second_item = generate_text("second item", 30)
    substituted_text = " ".join(
        "other" if position % 4 == 3 else word
        for position, word in enumerate(first_item.split())
    )
    edited_words = second_item.split()
    edited_words[10:12], edited_words[20:20] = [], ["three", "more", "words"]
    contaminated_rows = [
        (
            10,
            f"😀 {generate_text(10, 50)}. {first_item.upper().replace(' ', ', ')}! {generate_text(11, 50)}",
        ),
        (11, f"{generate_text(12, 30_000)} {substituted_text}"),
        (12, f"{' '.join(edited_words)} {generate_text(13, 200)} {first_item}"),
        (None, second_item),
        *[(100 + n, f"{generate_text(n, 9)} {second_item}") for n in range(30)],
    ]
    clean_rows = [
        (20, " ".join(first_item.split()[:6])),
        *[(200 + n, generate_text(-n - 1, 300)) for n in range(40)],
    ]
    items = [
        (1, first_item),
        (2, second_item),
        (3, second_item),
        (4, None),
        (5, ""),
        (6, "ka"),
    ]
    return [
        *contaminated_rows,
        contaminated_rows[0],
        *clean_rows,
        *make_edge_case_rows(),
    ], items


def test_flags_edited_and_frequent_copies_without_false_positives(spark):
    rows, items = make_contaminated_corpus()
    result = mark_contaminated(
        make_corpus(spark, rows), make_corpus(spark, items, ITEM_SCHEMA)
    ).collect()
    contaminated = {row.doc_id: row for row in result if row.contaminated}
    assert len(result) == len(rows)
    expected = {10: 1, 11: 1, 12: 1, None: 2} | dict.fromkeys(range(100, 130), 2)
    assert {doc_id: row.item_id for doc_id, row in contaminated.items()} == expected
    assert rows[0][1][contaminated[10].start : contaminated[10].stop] == items[0][
        1
    ].upper().replace(" ", ", ")
    assert (
        contaminated[10].score,
        contaminated[11].score,
        contaminated[12].n_items,
    ) == (1.0, (2 * 30 - 9) / 80, 2)


def test_scores_for_heavily_edited_copies_match_brute_force(spark):
    items = {
        item_id: generate_text(f"item {item_id}", 30 + 2 * item_id).split()
        for item_id in range(10)
    }
    texts, rng = [], random.Random(7)
    for words in items.values():
        every_third_replaced = [
            "other" if position % 3 == 2 else word
            for position, word in enumerate(words)
        ]
        every_third_deleted = [
            word for position, word in enumerate(words) if position % 3
        ]
        randomly_edited = [
            rng.choice(["other", "", f"{word} more"]) if rng.random() < 0.3 else word
            for word in words
        ]
        shuffled = rng.sample(words, len(words))
        for variant in (
            every_third_replaced,
            every_third_deleted,
            randomly_edited,
            shuffled,
        ):
            texts.append(f"{generate_text(len(texts), 20)} {' '.join(variant)}")
    scores = {
        (doc_id, item_id): local_alignment_score(words, text.split())
        for doc_id, text in enumerate(texts)
        for item_id, words in items.items()
    }
    expected = [
        (doc_id, item_id, score / (2 * len(items[item_id])))
        for (doc_id, item_id), score in scores.items()
        if score >= LeakRule().min_score(len(items[item_id]))
    ]
    benchmark_df = make_corpus(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    leaks_df = find_leaks(make_corpus(spark, enumerate(texts)), benchmark_df).select(
        "doc_id", "item_id", "score"
    )
    assert sort_rows(leaks_df.collect()) == sort_rows(expected) and len(
        expected
    ) == 3 * len(items)


def test_results_are_independent_of_benchmark_block_size(spark):
    rows, items = make_contaminated_corpus()
    docs_df = make_corpus(spark, rows)
    benchmark_df = make_corpus(spark, items, ITEM_SCHEMA)
    single_block_rows, multi_block_rows = (
        find_leaks(docs_df, benchmark_df, block_bytes=size).collect()
        for size in (1 << 20, 100)
    )
    assert sort_rows(single_block_rows) == sort_rows(multi_block_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and sort_rows(
        row[:2] for row in clean_df.collect()
    ) == sort_rows(rows[35:])
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
