"""Tests that sequence packing and the token store preserve the tokenizer's exact token IDs."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from legwork.llm import grammar, packing, token_store
from legwork.llm.arrays import lengths_to_offsets
from legwork.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

END_ID = 7


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(END_ID)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    return [
        (None, "no id"),
        *enumerate(texts, start=-5),
        (999, "again"),
        (999, "again"),
    ]


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, ID_TYPE).tolist()


text_fragments = st.sampled_from(
    [*" \n\t.,'sA1é日\xa0\x85 \x1c", "  ", "'ll", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(text_fragments, max_size=12).map("".join), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's A test., é"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Vocabulary.load(END_ID, path).encode(pa.array([text]))[0].tolist() == [
        *expected,
        END_ID,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([16, 21]))
def test_best_fit_assigns_each_chunk_to_fullest_bin_that_fits(lengths, capacity):
    bins, offsets = packing.best_fit_decreasing(np.array(lengths, np.int64), capacity)
    bin_loads = Counter()
    for chunk in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        candidate_loads = [
            load for load in bin_loads.values() if load + lengths[chunk] <= capacity
        ]
        assert (
            offsets[chunk] == bin_loads[bins[chunk]] == max(candidate_loads, default=0)
        )
        bin_loads[bins[chunk]] += lengths[chunk]


def test_packs_every_token_exactly_once_without_gaps(
    spark, vocabulary, ids_of, records
):
    documents = with_conflicting_columns(make_corpus(spark, records))

    packed = packing.pack_documents(
        documents, vocabulary, 128, shard_documents=200
    ).collect()

    expected = Counter(
        (doc_id, start, len(ids), *ids[start : start + 128])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in records)
        for start in range(0, len(ids), 128)
    )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *unpack_token_ids(c.ids)) for c in packed
        )
        == expected
    )
    sequence_lengths = Counter()
    for chunk in packed:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(
        sequence_lengths.values()
    ) == 128 and sequence_lengths.total() > 0.95 * 128 * len(sequence_lengths)


def test_packing_is_deterministic_after_shuffle_output_loss(spark, vocabulary, records):
    documents = make_corpus(spark, records).repartition(5)
    packed = packing.pack_documents(documents, vocabulary, 128, shard_documents=50)
    before = packed.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert packed.collect() == before


def test_skewed_doc_id_is_packed_across_multiple_shards(spark, vocabulary):
    documents = spark.range(0, 400, numPartitions=8).selectExpr(
        "1 AS doc_id", "'x' AS text"
    )
    packed = packing.pack_documents(documents, vocabulary, shard_documents=10).collect()
    assert len(packed) == 400 and len({chunk.sequence_id for chunk in packed}) > 4


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=150), min_size=1, max_size=5
    ),
    st.sampled_from([0, 65_530]),
    st.data(),
)
def test_grammar_compression_round_trips_any_token_range(documents, min_id, data):
    ids = np.concatenate(documents).astype(ID_TYPE) + min_id
    offsets = lengths_to_offsets(list(map(len, documents)))

    rules, symbols, symbol_offsets = grammar.compress(
        ids, offsets, max_rules=20, passes=5
    )

    assert rules.expand(symbols).tolist() == ids.tolist()
    assert (
        lengths_to_offsets(rules.expansion_lengths(symbols))[symbol_offsets].tolist()
        == offsets.tolist()
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids) + 3))
    assert rules.extract(symbols, start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_replaces_most_frequent_pair_first_and_nests_rules():
    ids = np.array([1, 2, 3] * 40 + [2, 3] * 9, ID_TYPE)
    rules, symbols, _ = grammar.compress(
        ids, lengths_to_offsets([len(ids)]), max_rules=3, passes=3
    )
    assert rules.rules.tolist() == [[2, 3], [1, 4], [5, 5]]
    assert (rules.lengths.tolist(), symbols.tolist()) == ([2, 3, 6], [6] * 20 + [4] * 9)


def test_token_store_round_trips_documents_and_ranges(
    spark, tmp_path, vocabulary, ids_of, records
):
    documents = with_conflicting_columns(make_corpus(spark, records[::-1]))
    store_dir = str(tmp_path)

    token_store.write_tokens(documents, vocabulary, store_dir, shard_tokens=2000)

    encoded = [ids_of(text) for _, text in records]
    starts = itertools.accumulate(map(len, encoded), initial=0)
    stored = token_store.read_tokens(spark, store_dir).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in stored
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(records, starts, encoded)
    ]
    range_rows = sorted(
        token_store.read_range(spark, store_dir, 12_345, 23_456).collect()
    )
    token_stream = list(itertools.chain(*encoded))
    assert (
        unpack_token_ids(b"".join(row.ids for row in range_rows))
        == token_stream[12_345:23_456]
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_store.write_tokens(documents, vocabulary, store_dir)


def test_empty_input_returns_no_rows(spark, tmp_path, vocabulary):
    token_store.write_tokens(make_corpus(spark, []), vocabulary, str(tmp_path))
    assert token_store.read_tokens(spark, str(tmp_path)).collect() == []
    assert packing.pack_documents(make_corpus(spark, []), vocabulary).collect() == []
