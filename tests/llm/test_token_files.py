"""Tests that token files round-trip the exact token IDs produced by tokenizing each full text."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spokecast.llm import tokenizing
from spokecast.llm.token_files import (
    CorruptBlockError,
    EncodingConfig,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from spokecast.llm.words import Lists
from tests.compare import to_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_across_multiple_blocks_and_files(
    spark, configured, output_dir, name, by_word
):
    texts = [
        generate_text(doc_id, doc_id, "fr") for doc_id in range(60)
    ] + EDGE_CASE_TEXTS[: 6 if by_word else 5]
    rows = list(zip(random.Random(4).sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += rows[:10]
    config = EncodingConfig(
        str(tokenizer_file(name)), end_id=1, by_word=by_word, block_ids=500
    )
    with configured("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(
            make_documents(spark, [*rows, (None, "no id")]), output_dir, config
        )
    rows.sort(key=lambda row: row[0])
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    assert sorted(to_rows(read_token_files(spark, output_dir))) == expected

    files = sorted(Path(output_dir).glob("part-*"))
    blocks = [
        unpack_block(block)
        for file in files
        for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert np.concatenate([doc_ids for doc_ids, _ in blocks]).tolist() == [
        row[0] for row in rows
    ]


def test_word_encoder_matches_full_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 3000)
    tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    word_encoder = tokenizing.CachedWordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    fragments = [
        *"abS .,'\n\t9é́ \x1c\x85Σİ😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "...",
    ]
    rng = random.Random(6)
    for _ in range(12):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)]
        )
        assert (
            word_encoder.encode(texts).to_arrow()
            == text_encoder.encode(texts).to_arrow()
        )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        tokenizing.CachedWordEncoder(
            tokenizer_file("byte_bpe_50k.json").read_text("utf-8")
        )


def test_detects_corruption_and_truncation_at_every_offset():
    block = pack_block(
        np.array([3, 9]), Lists(np.array([5, 6, 1, 1], np.uint32), np.array([0, 3, 4]))
    )
    # Intentionally corrupt the block by truncating it or flipping a bit at each offset.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)
