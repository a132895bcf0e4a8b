import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.packing import (
    AttentionCost,
    assemble_sequences,
    plan_balanced_packing,
    pack_documents,
)
from quayside.llm.tokens import Vocabulary
from tests.llm.corpus import documents, generate_text
from tests.support import collect_dicts, read_stored_rows

WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY = Vocabulary.from_file(WORD_TOKENIZER_PATH, 1, by_word=True)
TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\x1c\x85\xa0́\0'.1Σİé中😀",
    "'s",
    "word",
    "WORD",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "long" * 12,
]


def encode_text(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(chunks, group_col, offset_col):
    """Assert that each group's chunks are contiguous from offset 0 and return the end offset per group."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert (
            chunk[offset_col] == end_offsets[chunk[group_col]] and chunk["length"] > 0
        )
        end_offsets[chunk[group_col]] += chunk["length"]
    return end_offsets


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = VOCABULARY.encode(pa.array(["before", *texts], pa.string())[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text) for text in texts
    ]


def test_trailing_punctuation_encoding_matches_tokenizer():
    text = " ".join(
        f"It{first}{second}"
        for first in string.punctuation
        for second in ["", "s", *string.punctuation]
    )
    assert VOCABULARY.encode(pa.array([text]))[0].tolist() == encode_text(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    ids, _ = Vocabulary.from_file(BYTES, 7).encode(pa.array(["two  spaces\n", None]))
    assert ids.tolist() == [
        *Tokenizer.from_file(BYTES).encode("two  spaces\n").ids,
        7,
        7,
    ]


@given(st.lists(st.integers(1, 16)))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    cost = AttentionCost(1, 1)
    num_sequences = -(-sum(lengths) // 16)
    sequence_costs = [0] * num_sequences
    sequence_lengths = [0] * num_sequences
    remaining = list(lengths)
    for placement in plan_balanced_packing(lengths, 16, cost):
        assert remaining[placement.piece] == max(
            remaining
        ) and placement.skipped == lengths[placement.piece] - max(remaining)
        if candidates := [
            i
            for i in range(num_sequences)
            if sequence_lengths[i] + max(remaining) <= 16
        ]:
            assert (placement.sequence, placement.length) == (
                min(candidates, key=sequence_costs.__getitem__),
                max(remaining),
            )
        else:
            assert (placement.offset, placement.length) == (
                min(sequence_lengths),
                16 - min(sequence_lengths),
            )
        assert placement.offset == sequence_lengths[placement.sequence]
        sequence_costs[placement.sequence] += cost.of(placement.length)
        sequence_lengths[placement.sequence] += placement.length
        remaining[placement.piece] -= placement.length
    assert not any(remaining)


def test_sequence_costs_are_balanced():
    rng = random.Random(1)
    cost = AttentionCost(1, 1 / 256)
    totals = Counter()
    for placement in plan_balanced_packing(
        [rng.randint(1, 600) for _ in range(2000)], 2048, cost
    ):
        totals[placement.sequence] += cost.of(placement.length)
    assert max(totals.values()) < 1.05 * totals.total() / len(totals)


def test_query_packs_every_token_once_with_minimal_padding(spark, tiny_dir):
    tokens_by_doc = {
        row["doc_id"]: encode_text(row["text"])
        for row in read_stored_rows(tiny_dir, "documents")
    }
    chunks = collect_dicts(queries.packed_sequences(spark, tiny_dir))
    assert assert_contiguous(chunks, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = assert_contiguous(chunks, "sequence_id", "offset").values()
    assert (
        max(sequence_lengths) == 2048
        and sum(2048 - size for size in sequence_lengths) < 2048
    )
    for chunk in chunks:
        doc_tokens = np.array(tokens_by_doc[chunk["doc_id"]], "<u4")
        assert chunk["doc_tokens"] == len(doc_tokens)
        assert chunk["ids_crc32"] == zlib.crc32(
            doc_tokens[chunk["start"] :][: chunk["length"]]
        )


def test_edge_case_rows_across_multiple_pools(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "repeated row")] * 50,
        (4, generate_text(1, 30_000)),
    ]
    docs = documents(spark, rows)
    packed_df = pack_documents(docs, VOCABULARY, capacity=64, pool_bytes=20_000)
    sequences = assemble_sequences(packed_df).collect()
    assert all(4 * sum(row.lengths) == len(row.ids) <= 4 * 64 for row in sequences)
    token_counts = Counter(
        token for row in sequences for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        token for _, text in rows for token in encode_text(text)
    )
    repacked_df = pack_documents(
        docs.repartition(3), VOCABULARY, capacity=64, pool_bytes=20_000
    )
    assert set(repacked_df.collect()) == set(packed_df.collect())


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []
