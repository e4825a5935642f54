import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from domewatch.llm import queries
from domewatch.llm.encoding import Encoder
from domewatch.llm.packing import balance_windows, pack_windows, pack_documents
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_prose


def reference_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or queries.default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace_chars,
        *" \n" * 12,
        *"aB7.,'é😀",
        "'s",
        "'ll",
        "word",
        "\u200b",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    encoder = Encoder(Path(tokenizer_path).read_text())
    for _ in range(2):
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(texts, tokenizer_path)


def test_differencing_method_matches_known_partitions():
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_until_all_items_fit():
    assert pack_windows([], 10) == []
    assert len(pack_windows([5] * 6, 10)) == 3
    assert sorted(pack_windows([6] * 5, 10)) == [[0], [1], [2], [3], [4]]


def test_query_packs_every_token_once_with_minimal_padding(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: [*token_ids, 0]
        for doc_id, token_ids in zip(
            docs["doc_id"], reference_token_ids(docs["text"]), strict=True
        )
    }
    chunks = queries.packing_report(spark, data_dir).collect()
    doc_token_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            doc_token_counts[chunk.doc_id],
            zlib.crc32(token_ids),
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        doc_token_counts[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 33, 1024])
def test_edge_case_documents_round_trip_through_packing(spark, capacity):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_prose(4, 5_000)),
    ]
    docs = corpora.add_conflicting_columns(
        make_documents(spark, rows), "sequence_id", "pieces"
    )
    sequences = pack_documents(
        docs, queries.default_tokenizer_file(), capacity, 7, 9
    ).collect()
    actual = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        padded_length = (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else capacity
        )
        assert token_ids[sequence.n_tokens :] == [9] * (
            padded_length - sequence.n_tokens
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            actual += [
                (str(doc_id), start + n, token_ids[offset + n]) for n in range(length)
            ]
    expected_token_ids = reference_token_ids(text for _, text in rows)
    assert sorted(actual) == sorted(
        (str(doc_id), n, token)
        for (doc_id, _), doc_token_ids in zip(rows, expected_token_ids, strict=True)
        for n, token in enumerate([*doc_token_ids, 7])
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_prose(n, 10 * n)) for n in range(40)]
    forward_result, reversed_result = (
        pack_documents(
            make_documents(spark, ordered_rows, 1), queries.default_tokenizer_file()
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
