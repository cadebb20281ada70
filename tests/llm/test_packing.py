import math
import os
import random
import zlib
from collections import Counter, defaultdict
from struct import pack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paystrata.llm import tokens
from paystrata.llm.layouts import plan_layouts
from paystrata.llm.packing import assemble_sequences, pack_pieces
from paystrata.llm.queries import packed_sequences
from paystrata.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_dir, records, session_conf

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ÉTÉ\x1c\xa0ΟΔΟΣ e \u0301 12,5\x00",
    "a<|endoftext|>b ~ c~",
    "\U0001f600\u2028'S",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    docs: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, groups: int
) -> int:
    layouts = plan_layouts(histogram, capacity, groups)
    planned_counts = Counter()
    for count, content in layouts:
        assert (
            count > 0
            and 0 < sum(length * n_pieces for length, n_pieces in content) <= capacity
        )
        for length, n_pieces in content:
            planned_counts[length] += count * n_pieces
    assert planned_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**12)),
    st.integers(1, 30),
)
def test_every_piece_is_planned_exactly_once(histogram, groups):
    count_planned_sequences(histogram, 60, groups)


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    assert count_planned_sequences({40: 6_000, 30: 12_000}, 100, groups=30) == 6_000


def test_large_corpus_plan_is_close_to_lower_bound():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9) // (200 + length) for length in range(1, 2_049)
    }
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_planned_sequences(histogram, 2_048, groups=256)
        < 1.003 * total_tokens / 2_048
    )


def test_packed_sequences_match_reference_on_sample_corpus(spark):
    result = packed_sequences(spark, data_dir("sf0.01"))
    pieces = reference_pieces(
        sample("documents", "doc_id", "text"), tokenizer_file(), 2_048
    )
    assert collect_multiset(result.drop("sequence_id", "offset")) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 2_048)
    assert count_gapless_sequences(records(result), 2_048) <= 1.005 * min_sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, scratch, name):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(7, "a " * 31)] * 2,
        (8, "a " * 32),
        (9, generate_text(0, 30_000)),
    ]
    pieces = tokenize_documents(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, docs)),
        tokenizer_file(name),
        32,
    )
    packed = pack_pieces(pieces, scratch, 32)
    assert collect_multiset(packed.drop("sequence_id", "offset")) == Counter(
        reference_pieces(docs, tokenizer_file(name), 32)
    )
    rows = records(packed)
    sequences = {row["sequence_id"]: row for row in records(assemble_sequences(packed))}
    assert count_gapless_sequences(rows, 32) == len(sequences)
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_token_ids_are_independent_of_chunk_and_cache_size(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 700)
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    texts = [generate_text(seed, seed * 7 % 200, 900) for seed in range(60)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    state = tokens._init_encoder_state(tokenizer)
    chunks = tokens._rechunk_batches(iter(pa.table({"text": texts}).to_batches(7)))
    actual = [
        ids
        for chunk in chunks
        for ids in tokens._encode_by_word(chunk["text"], state).to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encode_by_word_matches_tokenizer_on_arbitrary_text():
    state = tokens._init_encoder_state(Tokenizer.from_file(tokenizer_file()))
    characters = "aJzÉßÿ.,!$' \n" * 30 + "".join(map(chr, range(0x320)))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text(characters) | st.just(tokens._PROBE_TEXT), max_size=20))
    def assert_encodings_match(texts):
        text_array = pa.array(texts, pa.string())
        assert tokens._encode_by_word(text_array, state) == tokens._encode_each(
            text_array, state
        )

    assert_encodings_match()


def test_packing_is_deterministic_and_handles_invalid_lengths_and_extra_columns(
    spark, scratch
):
    rows = [*enumerate([None, 0, 11, *[10] * 200, *range(1, 10), *range(1, 10)])]
    pieces = with_conflicting_columns(table(spark, "number int, length int", rows))
    packed = sorted(
        records(pack_pieces(pieces, scratch, 10)), key=lambda row: row["number"]
    )
    assert [(row["sequence_id"], row["offset"], row["rank"]) for row in packed[:3]] == [
        (None, None, "extra")
    ] * 3
    assert count_gapless_sequences(packed[3:], 10) == 209
    with session_conf(spark, {"spark.sql.shuffle.partitions": 17}):
        assert (
            sorted(
                records(pack_pieces(pieces.coalesce(1), scratch, 10)),
                key=lambda row: row["number"],
            )
            == packed
        )


def test_empty_input_produces_no_sequences(spark, scratch):
    assert assemble_sequences(
        pack_pieces(
            tokenize_documents(table(spark, DOCS_SCHEMA, []), tokenizer_file(), 8),
            scratch,
            8,
        )
    ).isEmpty()
