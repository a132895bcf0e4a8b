import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, suffix_dedup
from quayside.llm.arrays import sizes_to_offsets
from quayside.llm.multikey import multikey_quicksort
from quayside.llm.suffix_dedup import remove_duplicate_substrings
from quayside.llm.suffixes import SuffixLayout
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_values, create_df, read_stored_rows


def brute_force_dedup(texts, min_length=100):
    """Yield the removed duplicate spans and the retained bytes for each text, in input order."""
    seen = set()
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - min_length + 1):
            if content[i : i + min_length] in seen:
                duplicate_mask[i : i + min_length] = b"x" * min_length
            seen.add(content[i : i + min_length])
        retained = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], retained


def outcome(result):
    sorted_rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept)) for row in sorted_rows
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 8, b"a" * 8, b"a" * 7 + b"\xff"]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_sorts(word_lists):
    strings = [b"".join(words) for words in word_lists]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"head": 8, "bucket_suffixes": 200},
        {"head": 9, "bucket_suffixes": 200, "most_samples": 300},
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, tuning):
    rng = random.Random(1)
    parts = [
        *(generate_text(seed, rng.randint(1, 9)) for seed in range(12)),
        "ab" * 20,
        "\0" * 35,
        "é" * 18,
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) + generate_text(n, n % 7)
        for n in range(80)
    ]
    result = remove_duplicate_substrings(
        documents(spark, enumerate(texts, -40)), length=30, **tuning
    )
    assert outcome(result) == list(brute_force_dedup(texts, 30))


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    layout, num_docs = SuffixLayout(100, 20), 3000
    text = generate_text(1, 40)[:100].encode()
    texts_df = create_df(
        spark,
        "doc bigint, twin bigint, text binary",
        [(doc_id, 0, text) for doc_id in range(num_docs)],
    )
    partitioner = suffix_dedup._build_range_partitioner(texts_df, layout, 256, 1 << 18)
    corpus = (
        np.frombuffer(text * num_docs, np.uint8),
        sizes_to_offsets([100] * num_docs),
        np.arange(num_docs),
        np.zeros(num_docs, int),
    )
    sizes = Counter(
        bucket
        for records in layout.records(*corpus)
        for bucket in partitioner.deal(records)[1]
    )
    assert sizes.total() == num_docs and max(sizes.values()) < 2 * 256


def test_edge_case_rows(spark):
    passage = generate_text(1, 40)[:100]
    long_text = generate_text(2, 40_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, passage)] * 2,
        (4, passage[:99]),
        (5, passage[99:] + passage[:50]),
        (6, passage[50:]),
        (7, "x" * 101),
        (8, long_text + passage + long_text[60_000:70_000]),
        (9, f"é{passage}è"),
        (10, f"ĩ{passage}é"),
        (None, passage),
    ]
    result = remove_duplicate_substrings(documents(spark, rows).coalesce(1))
    expected = list(brute_force_dedup(dict(rows).values()))
    assert outcome(result) == [*expected[:3], *expected[2:]]
    assert_colliding_columns_preserved(result, "removed", "kept")


def test_texts_with_same_id_are_separate_documents(spark):
    passage = generate_text(1, 40)
    result = remove_duplicate_substrings(
        documents(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    )
    assert sorted(len(retained) for _, retained in outcome(result)) == [
        1,
        1 + len(passage),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_stored_rows(tiny_dir, "documents")
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (spans, retained) in zip(
            texts.items(), brute_force_dedup(texts.values())
        )
    ]
    assert_values(queries.repeated_passages(spark, tiny_dir), expected)
