from pitlake.operators.keyword_search import ALL_DOCUMENTS_TERM, build_postings
from tests.support import assert_rows, create_df, physical_plan


def test_term_frequencies_are_computed_without_aggregation(spark):
    postings_df = build_postings(
        create_df(
            spark,
            [(1, "Pit lap, PIT é pit"), (2, None), (3, "?")],
            "item int, text string",
        )
    )
    assert "Aggregate" not in physical_plan(postings_df)
    assert postings_df.dtypes == [
        ("item", "int"),
        ("length", "int"),
        ("term", "string"),
        ("frequency", "bigint"),
    ]
    sentinel_postings = [
        (1, 5, ALL_DOCUMENTS_TERM, 1),
        (2, 0, ALL_DOCUMENTS_TERM, 1),
        (3, 0, ALL_DOCUMENTS_TERM, 1),
    ]
    assert_rows(
        postings_df,
        [*sentinel_postings, (1, 5, "pit", 3), (1, 5, "lap", 1), (1, 5, "é", 1)],
    )
