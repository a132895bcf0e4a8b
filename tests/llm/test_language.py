import re
from collections import Counter

import pytest

from quayside.llm import queries
from quayside.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_values, create_df, collect_dicts, read_stored_rows

SYLLABLES = {
    "north": "sk ø rå gn lt ve",
    "south": "la mi ño que ri sa",
    "east": "да ни ко ст ру ве",
}
TRAINING = [
    (generate_text(seed, 200, parts), lang)
    for lang, parts in SYLLABLES.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING, (None, "north"), ("unlabelled", None), ("123", "digits")]
    return fit_language_profiles(
        with_colliding_columns(create_df(spark, "text string, lang string", rows)),
        size=60,
    )


def build_ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_rank_distances_match_reference_implementation(spark, profiles):
    lang_profiles = {
        name: build_ngram_profile([text for text, lang in TRAINING if lang == name], 60)
        for name in SYLLABLES
    }
    texts = [
        generate_text(9, num_words, parts)
        for parts in SYLLABLES.values()
        for num_words in (1, 40)
    ]
    texts += ["SKØ, la-la 12 да", "xxx", generate_text(3, 100_000, SYLLABLES["east"])]
    for row in identify_languages(
        documents(spark, enumerate(texts)), profiles, grams=25
    ).collect():
        doc_profile = build_ngram_profile([row.text], 25)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 60
                    for rank, ngram in enumerate(doc_profile)
                ),
                name,
            )
            for name, profile in lang_profiles.items()
        )
        assert tuple(row.language) == (
            lang,
            pytest.approx(1 - distance / (60 * len(doc_profile))),
        )


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = [(1, None), (2, ""), (None, "12 ?!"), (3, "́"), (3, "́"), (4, "😀")]
    result = identify_languages(documents(spark, rows), profiles)
    assert_values(
        result.select("doc_id", "language.*"),
        [(doc_id, "und", 0.0) for doc_id, _ in rows],
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    north, south = (
        generate_text(7, 50, SYLLABLES[name]) for name in ("north", "south")
    )
    docs = documents(
        spark,
        [
            (1, north),
            (1, north),
            (None, south),
            (2, None),
            (3, "42"),
            (4, "漢字 𠀀𠀁 かな"),
        ],
    )
    assert_values(
        filter_by_language(docs, profiles).select("doc_id"), [(1,), (1,), (None,)]
    )
    assert_values(
        filter_by_language(docs, profiles, ["south"]).select("doc_id"), [(None,)]
    )
    assert_colliding_columns_preserved(filter_by_language(docs, profiles))


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (1, "word", None),
        (2, "漢字", None),
        (3, "42 ?!", None),
        (4, "", None),
        (5, None, None),
    ]
    docs = create_df(spark, "doc_id bigint, text string, lang string", rows)
    empty_profiles = fit_language_profiles(docs)
    assert_values(filter_by_language(docs, empty_profiles), rows[:2])
    assert filter_by_language(docs, empty_profiles, ["north"]).collect() == []


def test_empty_tables(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(
        create_df(spark, "text string, lang string", [])
    )
    assert_values(
        identify_languages(documents(spark, [(1, "word")]), empty_profiles).select(
            "language.*"
        ),
        [("und", 0.0)],
    )


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    predictions = collect_dicts(queries.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert len(is_correct) > len(true_labels) / 5 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
