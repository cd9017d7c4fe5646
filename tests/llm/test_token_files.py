"""Lossless round-trip tests for Simple-8b encoding, single shard files and whole corpora."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured
from wagelens.llm import simple8b
from wagelens.llm.queries import BYTE_VOCABULARY
from wagelens.llm.token_files import (
    list_token_files,
    read_token_files,
    write_token_files,
)
from wagelens.llm.token_shards import ShardReader, ShardWriter
from wagelens.llm.tokenizer import vocabulary_file

NEAR_A_POWER_OF_TWO = st.builds(
    lambda bits, delta: max(2**bits - delta, 0), st.integers(0, 32), st.integers(1, 3)
)
RUNS = st.lists(
    st.tuples(NEAR_A_POWER_OF_TWO, st.sampled_from([1, 1, 1, 2, 7, 61, 400])),
    max_size=30,
)


@settings(deadline=None, database=None, derandomize=True)
@given(RUNS, st.sampled_from([5, 250, 1024]))
def test_blocks_decode_independently(runs, ids_per_block):
    ids = np.array([value for value, n in runs for _ in range(n)], np.uint32)
    words, escapes, sizes = simple8b.encode(ids, ids_per_block)
    assert simple8b.decode(words, escapes).tolist() == ids.tolist()
    for end, size in list(zip(sizes.cumsum(axis=0), sizes))[:8]:
        id_slice, word_slice, escape_slice = map(slice, end - size, end)
        assert (
            simple8b.decode(words[word_slice], escapes[escape_slice]).tolist()
            == ids[id_slice].tolist()
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    max_value = min(max(2 ** int(simple8b.WIDTHS[selector]) - 2, 0), 2**32 - 1)
    encoded = simple8b.encode(
        np.full(simple8b.COUNTS[selector] + (selector == 15), max_value, np.uint32)
    )
    assert (encoded.words[0] >> 60, len(encoded.words), len(encoded.escapes)) == (
        selector,
        1 + (selector == 15),
        0,
    )


def test_outlier_is_escaped_instead_of_increasing_bit_width():
    encoded = simple8b.encode(
        np.array([1, 2, 3, 4, 5, 6, 7, 50_000, 8, 9, 10, 11, 12, 13, 14], np.uint32)
    )
    assert (encoded.words.tolist(), encoded.escapes.tolist()) == (
        [0x5EDCBA98F7654321],
        [50_000],
    )


def test_shard_reader_supports_range_reads_and_rejects_truncated_file():
    ids = (np.random.default_rng(1).pareto(0.3, 5000) % 2**32).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.add(pa.array([4, None]), ids[:1500], np.array([0, 1, 1500]))
    writer.add(pa.array([2**63 - 1]), ids[1500:], np.array([0, 3500]))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [4, None, 2**63 - 1],
        [0, 1, 1500, 5000],
    )
    for start, stop in [
        (0, 5000),
        (1023, 1025),
        (1024, 1500),
        (1499, 2600),
        (4999, 5000),
        (7, 7),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_edge_cases_round_trip_in_id_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [(i * 37 % 50, random_text(i, i)) for i in range(50)] + edge_case_rows()
    path = str(tmp_path / "token files")
    vocabulary_path = vocabulary_file(BYTE_VOCABULARY)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(
        spark, no_coalesce_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        write_token_files(
            with_conflicting_columns(create_docs_df(spark, rows)),
            path,
            vocabulary_path,
            end_id=0,
            ids_per_file=200,
        )
    files = [
        Path(row.file.removeprefix("file:"))
        for row in list_token_files(spark, path).collect()
    ]
    assert len(files) > 8
    files[0].with_name("left-by-a-lost-executor.s8b").write_bytes(files[0].read_bytes())

    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    ref_tokenizer = Tokenizer.from_file(vocabulary_path)
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        [
            (
                doc_id,
                [*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            )
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()

    write_token_files(create_docs_df(spark, []), path, vocabulary_path, end_id=0)
    assert read_token_files(spark, path).isEmpty()
