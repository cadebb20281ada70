from paystrata.llm.jaccard import drop_near_duplicates
from paystrata.llm.sifting import split_by_key_hash
from tests.llm.corpus import DOCS_SCHEMA, generate_text, table, with_conflicting_columns
from tests.support import collect_multiset, settings


def test_only_rows_with_matching_key_are_candidates(spark, scratch):
    df = table(
        spark, "name string, key_hash int", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    candidates_df, unmatched_df = split_by_key_hash(
        df, table(spark, "name string", [["a"], ["a"], ["c"]]), "name", scratch
    )
    assert (collect_multiset(candidates_df), collect_multiset(unmatched_df)) == (
        {("a", 1): 2},
        {("b", 2): 1, (None, 3): 1},
    )


def test_all_rows_are_candidates_when_hashes_exceed_broadcast_limit(spark, scratch):
    df = table(spark, "name string", [["a"], ["b"]])
    with settings(spark, {"broadcastBytes": 1}):
        candidates_df, unmatched_df = split_by_key_hash(
            df, df.filter("name = 'a'"), "name", scratch
        )
    assert (
        collect_multiset(candidates_df) == collect_multiset(df)
        and unmatched_df.isEmpty()
    )


def test_removes_duplicates_when_only_hashes_fit_broadcast_limit(spark, scratch):
    docs = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, generate_text(doc_id % 50, 30)) for doc_id in range(100)],
        )
    )
    with settings(spark, {"broadcastBytes": 1_000}):
        deduped_df = drop_near_duplicates(docs, scratch)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df) == collect_multiset(docs.filter("doc_id < 50"))
