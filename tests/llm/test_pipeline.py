from collections import Counter

import pytest

import corpus_pipeline
from paystrata.llm.queries import read_corpus_table
from paystrata.storage.files import materialize
from tests.llm.corpus import sample, table, with_conflicting_columns, words
from tests.llm.test_jaccard import reference_groups
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import count_gapless_sequences
from tests.support import collect_multiset, data_dir, records, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, scratch):
    input_dir = data_dir("sf0.01")
    tables = [read_corpus_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        tables.append(materialize(stage(spark, tables[-1], input_dir), scratch))
    *stage_dfs, packed = tables
    assert all(
        docs.dtypes == stage_dfs[0].dtypes
        and docs.filter("n_chars <> length(text)").isEmpty()
        for docs in stage_dfs
    )
    _, filtered, line_deduped, doc_deduped, mixed = [
        collect_tuples(docs.select("doc_id", "text")) for docs in stage_dfs
    ]

    confusion = Counter(
        (label, doc_id in dict(filtered))
        for doc_id, label in sample("labels", "doc_id", "quality")
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
    assert sorted(line_deduped) == [
        (doc_id, text) for doc_id, text, _ in reference_line_dedup(filtered) if text
    ]
    canonical_ids = {
        component for _, _, component, _ in reference_groups(line_deduped, 5, 80)
    }
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row[0] in canonical_ids
    ) and len(doc_deduped) < len(line_deduped)
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(words(text)) for _, text in docs) for docs in (mixed, doc_deduped)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)
    assert collect_multiset(packed.filter("piece = 0").select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in mixed
    )
    count_gapless_sequences(records(packed), 2_048)
    assert collect_multiset(corpus_pipeline.run(spark, input_dir)) == collect_multiset(
        packed
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.PIPELINE_STAGES,
    ids=dict(corpus_pipeline.PIPELINE_STAGES),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    labels = dict(sample("labels", "doc_id", "quality"))
    clean_text = " ".join(
        text
        for doc_id, text in sample("documents", "doc_id", "text")
        if labels.get(doc_id)
    )
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        *[(2, clean_text.replace("\n", " "), None, None, None)] * 2,
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    result = stage(spark, docs, data_dir("sf0.001"))
    if name == "best_fit_packing":
        assert collect_multiset(result.filter("piece = 0").select("doc_id")) == Counter(
            row[:1] for row in rows
        )
    else:
        output_counts = collect_multiset(result)
        assert set(output_counts) <= set(rows) and output_counts[rows[-1]] >= 2
    assert stage(spark, docs.limit(0), data_dir("sf0.001")).isEmpty()
