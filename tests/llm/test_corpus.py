"""Tests for the helpers shared by the corpus operators."""

import pytest

from tests.building import multiset, collect_row_counts
from tests.llm.texts import documents, edge_case_rows
from wardlight.llm.corpus import deduplicate_with_counts, row_key

DISTINCT_ROWS = [(1, "a"), (1, "b"), (2, "a")]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "rows",
    [[], DISTINCT_ROWS, [*DISTINCT_ROWS, *edge_case_rows() * 2, *[(None, None)] * 50]],
)
def test_deduplicates_rows_and_counts_copies(spark, configure, rows, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    deduplicated_df = deduplicate_with_counts(
        documents(spark, rows).select(row_key().alias("key"), "text")
    )
    assert collect_row_counts(deduplicated_df, "key.id", "text", "copies") == multiset(
        *((*row, copies) for row, copies in multiset(*rows).items())
    )
