import random
import re
import string

import pytest

from quayside.llm import queries, queries_sql
from quayside.llm.decontamination import (
    find_benchmark_hits,
    compute_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, assert_values, create_df

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def benchmark(spark, rows):
    return with_colliding_columns(create_df(spark, "item_id bigint, text string", rows))


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        size = min(13, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        0 < len(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_brute_force(spark, docs, items):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [i for span in row.spans for i in range(*span)],
            *row[4:],
        )
        for row in compute_contamination(
            documents(spark, docs), benchmark(spark, items)
        ).collect()
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in docs
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_items_of_varying_length_with_tied_hashes(spark):
    rng = random.Random(1)
    items = [
        (size, " ".join(rng.choices("ab" if size > 6 else "abcdefgh", k=size)))
        for size in range(1, 40)
    ]
    docs = [
        (n, " ".join(rng.choices("abcdefgh"[: 2 + n % 7], k=rng.randint(0, 300))))
        for n in range(60)
    ]
    docs += [(100 + size, text) for size, text in items] + [(200, "a " * 50)]
    assert_matches_brute_force(spark, docs, [*items, (50, "a " * 14)])


def test_edge_case_rows(spark):
    item = generate_text(1, 30)
    accented = "Élan " + generate_text(2, 12)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item.upper().replace(" ", ",\n")),
        *[(5, item)] * 2,
        (5, generate_text(3, 30)),
        (None, item),
        (None, "clean"),
        (6, " ".join(item.split()[:12])),
        (7, accented),
        (8, accented.lower()),
        (9, f"{generate_text(4, 100_000)} {item}"),
        (10, f"{accented} {generate_text(5, 247)}"),
        (11, f"{accented} {generate_text(5, 248)}"),
    ]
    assert_matches_brute_force(
        spark,
        docs,
        [(1, item), (1, item), (2, item), (None, accented), (3, None), (4, "...")],
    )


def test_shared_instruction_reports_all_matching_items(spark):
    instruction = generate_text(0, 15)
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 20)}")
        for item_id in range(1, 400)
    ]
    docs = [
        (1, f"{instruction} " * 20),
        (2, items[7][1]),
        (3, " ".join(instruction.split()[:12])),
        (4, "a " * 500),
    ]
    assert_matches_brute_force(spark, docs, [*items, (500, "a " * 2000)])


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(1, 20)
    docs = documents(
        spark,
        [
            (1, item),
            (1, "clean"),
            (None, item),
            (None, None),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert_values(
        clean_df.select("doc_id", "text"),
        [(1, "clean"), (None, None), (2, "twice"), (2, "twice")],
    )
    assert_colliding_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, generate_text(1, 20))])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_rejects_ngram_larger_than_window(spark):
    with pytest.raises(ValueError, match="gram"):
        find_benchmark_hits(
            documents(spark, []), benchmark(spark, []), window=5, gram=6
        )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    assert_matches_sql(result, data_dir, queries_sql.BENCHMARK_CONTAMINATION)
