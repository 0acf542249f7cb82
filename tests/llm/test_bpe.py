import json
import os
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import create_df, records
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wickmill.llm.bpe import load_tokenizer, with_decoded_text, with_token_ids

# Blocks of 64 code points in the first two planes, excluding ideographs, Hangul and surrogates.
UNICODE_BLOCK_STARTS = [
    *range(0, 0x3400, 64),
    *range(0xA000, 0xAC00, 64),
    *range(0xF900, 0x20000, 64),
]
EDGE_CASE_TEXTS = [
    "It's THEY'LL we've  \t\n 12345 3.14 ½ Ⅷ",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ é ạ̇ 한가",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|end",
    "\x00\x1c\x1f\x85\xa0᠎​ 　﻿ 👩‍👩‍👧 漢字",
    "a" * 3001 + " " + "!" * 777 + "ha" * 500,
    "",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(name):
    path = get_tokenizer_path(name)
    tokenizer = load_tokenizer(path)
    reference = tokenizers.Tokenizer.from_file(path)

    @settings(deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text() | st.text("abes' \n1!")))
    @example(EDGE_CASE_TEXTS)
    @example(
        [
            "".join(f"á{chr(p)}̣! " for p in range(start, start + 64))
            for start in UNICODE_BLOCK_STARTS
        ]
    )
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        sequences = tokenizer.encode(texts)
        assert [ids.tolist() for ids in sequences] == expected
        assert tokenizer.decode(sequences) == reference.decode_batch(
            expected, skip_special_tokens=False
        )

    check()


def test_edge_case_rows_round_trip(spark):
    tokenizer = load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows("Hello world")]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    decoded_df = with_decoded_text(with_token_ids(docs_df, tokenizer), tokenizer)
    assert collect_by_id(decoded_df, "decoded") == {
        doc_id: text or "" for doc_id, text in rows
    }
    invalid_ids_df = create_df(
        spark, "token_ids binary", [(None,), (np.array([64, 10**6], "<u4").tobytes(),)]
    )
    assert records(with_decoded_text(invalid_ids_df, tokenizer), "decoded") == [
        ("",),
        ("a",),
    ]


def test_rejects_unsupported_settings_that_affect_token_ids(tmp_path):
    spec = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        load_tokenizer(str(tmp_path / "other.json"))
