import pytest

from quayside.llm import rows
from quayside.llm.rows import document_key, filter_by_keys
from tests.llm.corpus import assert_colliding_columns_preserved, documents
from tests.support import assert_values

LISTED = [(1, "one"), (2, "twice"), (2, "twice"), (None, "no id"), (3, None)]
OTHERS = [(1, "another text"), (None, None), (None, "one"), (4, "")]


@pytest.mark.parametrize(("how", "expected"), [("semi", LISTED), ("anti", OTHERS)])
@pytest.mark.parametrize(
    "exceeded", [[], ["MOST_BROADCAST_KEYS"], ["MOST_BROADCAST_KEYS", "FILTER_KEYS"]]
)
def test_filter_by_keys_returns_same_rows_across_key_count_thresholds(
    spark, monkeypatch, exceeded, how, expected
):
    for threshold_name in exceeded:
        monkeypatch.setattr(rows, threshold_name, 0)
    docs = documents(spark, LISTED + OTHERS)
    filtered_df = filter_by_keys(
        docs, documents(spark, LISTED).select(document_key().alias("key")), how
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_values(filtered_df.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(filtered_df)
