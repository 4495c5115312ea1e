"""Tests for excluding documents by ID when the ID set is too large to broadcast."""

from spokecast.llm import documents as module
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpus import make_documents


def test_exclusion_is_exact_with_saturated_filter(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(module, "_MOST_CELLS", 16)
    docs = make_documents(
        spark, [(doc_id, "text") for doc_id in [*range(1500), 1, 3, None]]
    )
    filtered_df = module.exclude_documents(docs, spark.range(0, 2000, 3).toDF("doc_id"))
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df, [row for row in to_rows(docs) if row[0] is not None and row[0] % 3]
    )
