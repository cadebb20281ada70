"""Tokenize documents and split the token ids into pieces of bounded length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from paystrata.llm.columns import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Bytes of text encoded per chunk, and the size at which a worker clears its word cache.
CHUNK_BYTES = 8 << 20
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 100

_ID_LIST_TYPE = pa.list_(pa.uint32())
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", "[.,;:!?#$%&*]"
_PROBE_TEXT = (
    "It's a  Well-known\tFACT,\n\n12 of\r\nthem\vsay:\f(naïve) ÀÖØÞ!! Größe.#$%&*;? ÿ"
)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _init_encoder_state(tokenizer: Tokenizer) -> dict:
    """Return the initial state: the tokenizer, its end-of-word token ids and an empty ``words``/``ids`` cache."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_end_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    ]
    cache = {"words": pa.array([], pa.string()), "ids": pa.array([], _ID_LIST_TYPE)}
    return {
        "tokenizer": tokenizer,
        "endings": np.array(word_end_ids, TOKEN_ID_DTYPE),
        **cache,
    }


def _encode_each(texts: pa.Array, state: dict) -> pa.ListArray:
    return pa.array(
        [
            np.array(_encode_text(state["tokenizer"], text.as_py()), TOKEN_ID_DTYPE)
            for text in texts
        ],
        _ID_LIST_TYPE,
    )


def _encode_words_batched(words: pa.Array, state: dict) -> pa.ListArray:
    """Encode words in batches and split the ids at end-of-word tokens.

    Each word should have exactly one such token. If the counts differ, fall back to one call per word.
    """
    groups = pa.ListArray.from_arrays(
        [*range(0, len(words), WORDS_PER_CALL), len(words)], words
    )
    ids = _encode_each(pc.binary_join(groups, " "), state).values
    end_offsets = np.flatnonzero(np.isin(ids, state["endings"])) + 1
    if len(end_offsets) != len(words):
        return _encode_each(words, state)
    return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def _encode_words_cached(words: pa.Array, state: dict) -> pa.ListArray:
    """Return the token ids of each word, calling the tokenizer only for words not cached in ``state``."""
    if state["words"].nbytes + state["ids"].nbytes > REMEMBERED_BYTES:
        state.update(_init_encoder_state(state["tokenizer"]))
    dict_encoded = pa.concat_arrays([state["words"], words]).dictionary_encode()
    n_cached = len(state["words"])
    misses = dict_encoded.dictionary[n_cached:]
    is_simple = pc.match_substring_regex(
        misses, f"^(?:{_LETTERS}+|{_MARKS}+)$"
    ).to_numpy(zero_copy_only=False)
    id_arrays = [
        _encode_each(misses.filter(~is_simple), state),
        _encode_words_batched(misses.filter(is_simple), state),
    ]
    ordered_ids = pa.concat_arrays(id_arrays).take(
        is_simple.argsort(kind="stable").argsort()
    )
    state.update(
        words=dict_encoded.dictionary, ids=pa.concat_arrays([state["ids"], ordered_ids])
    )
    return state["ids"].take(dict_encoded.indices[n_cached:])


def _concat_ids_by_group(ids: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of the elements of ``groups`` into one list per group."""
    return pa.ListArray.from_arrays(ids.offsets.take(groups.offsets), ids.values)


def _encode_by_word(texts: pa.Array, state: dict) -> pa.ListArray:
    """Encode texts word by word. The tokenizer must drop whitespace, lowercase and split off trailing punctuation."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    is_plain = pc.match_substring_regex(
        dict_encoded.dictionary, f"^{_LETTERS}+{_MARKS}*$"
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(dict_encoded.dictionary), f"{_MARKS}+", r" \0"
    )
    parts = pc.ascii_split_whitespace(
        pc.if_else(is_plain, normalized, dict_encoded.dictionary)
    )
    return _concat_ids_by_group(
        _concat_ids_by_group(_encode_words_cached(parts.values, state), parts).take(
            dict_encoded.indices
        ),
        words,
    )


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of about ``CHUNK_BYTES``. The row that reaches the limit ends the chunk."""
    pending, capacity = [], CHUNK_BYTES
    for batch in batches:
        while batch.num_rows:
            cum_bytes = (
                pc.binary_length(batch["text"]).to_numpy() + TOKEN_ID_DTYPE.itemsize
            ).cumsum()
            n_rows = min(cum_bytes.searchsorted(capacity) + 1, len(cum_bytes))
            pending = [*pending, batch[:n_rows]]
            batch = batch[n_rows:]
            capacity = capacity - cum_bytes[n_rows - 1]
            if capacity <= 0:
                yield pa.concat_batches(pending)
                pending, capacity = [], CHUNK_BYTES
    if pending:
        yield pa.concat_batches(pending)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_index = np.arange(len(doc_lengths)).repeat(piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (piece_counts.cumsum() - piece_counts)[doc_index]
    )
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_tokens,
            "length": lengths,
            "ids": pa.array(
                [
                    piece.astype(TOKEN_ID_DTYPE).tobytes()
                    for piece in np.split(ids, lengths.cumsum()[:-1])
                ],
                pa.binary(),
            ),
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id`` and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces one piece containing only ``eos_id``. Every row is treated
    as a separate document, even if it is a duplicate or its id is null. Other columns are ignored.

    ``tokenizer_file`` is in the ``tokenizers`` library's format and only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    init_state = _init_encoder_state(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    use_cache = len(init_state["endings"]) and _encode_by_word(
        probe, init_state
    ) == _encode_each(probe, init_state)
    encode = _encode_by_word if use_cache else _encode_each
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    state = docs.sparkSession.sparkContext.broadcast(init_state)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches):
            yield _split_into_pieces(
                chunk["doc_id"],
                encode(chunk["text"].cast(pa.string()), state.value),
                max_tokens,
                eos_id,
            )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)
