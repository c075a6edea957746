from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_edge_case_corpus,
    with_conflicting_columns,
)
from tillhouse.llm import blocks
from tillhouse.llm.bpe import Vocabulary, decode, encode, merge_word
from tillhouse.llm.pretokens import SPLIT_PATTERN, split_words
from tillhouse.llm.texts import TextBatch
from tillhouse.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    "I'll say it's 1,234.50 €; they'RE   not\n\n\n sure \n",
    "<|endoftext|> 👩‍👩‍👧 ٣٤ नमस्ते e\u0301 Ⅷ ½",
    "a\x1c \x1f b\x85 \u2028\u3000 \u180e\ufeff\ufffd",
    " " * 5000,
    "".join(map(chr, range(0x3000))),
    "'s".join(map(chr, range(0xE000, 0x40000, 23))),
]


@pytest.mark.parametrize(
    "session_name, block_bytes", [("spark", 2**24), ("wide_spark", 5000)]
)
def test_token_ids_match_tiktoken_and_round_trip(
    request, monkeypatch, vocabulary, library_ids, session_name, block_bytes
):
    monkeypatch.setattr(blocks, "FAN_OUT", 5)
    rows = generate_edge_case_corpus() + list(enumerate(EDGE_CASE_TEXTS))
    encoded_df = encode(
        create_documents_df(request.getfixturevalue(session_name), rows),
        vocabulary,
        block_bytes=block_bytes,
    )
    result = decode(
        encoded_df.selectExpr("*", "token_ids AS ids"), vocabulary
    ).collect()
    expected = [
        (doc_id, tuple(library_ids(text)), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == Counter(expected)


@settings(deadline=None, max_examples=300)
@given(st.text("aeinrstß語", min_size=1, max_size=60))
def test_merge_word_matches_tiktoken(vocabulary, library_ids, word):
    assert merge_word(word.encode(), vocabulary.ranks) == library_ids(word)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("'' \n\xa0strevmldS1٣.é😀").map(str.encode) | st.binary(), min_size=1
    )
)
def test_split_words_fast_path_matches_regex(texts):
    batch = TextBatch.of(pa.array(texts))
    (words, counts), (regex_words, regex_counts) = (
        split_words(batch, pattern) for pattern in (SPLIT_PATTERN, f"({SPLIT_PATTERN})")
    )
    assert words == regex_words and counts.tolist() == regex_counts.tolist()


def test_round_trip_preserves_invalid_utf8_and_other_columns(wide_spark, vocabulary):
    # Synthetic input that is intentionally invalid UTF-8.
    df = with_conflicting_columns(
        wide_spark.range(1).selectExpr("string(X'61FF20C328') AS text")
    )
    encoded_df = encode(df, vocabulary, packed=True)
    ((token_ids, packed_ids),) = encoded_df.select("token_ids", "packed_ids").collect()
    assert packed_ids == b"".join(
        token_id.to_bytes(4, "little") for token_id in token_ids
    )
    assert decode(encoded_df, vocabulary).first().decoded == b"a\xff \xc3("
    assert_conflicting_columns_preserved(decode(encoded_df, vocabulary))


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    df = create_local_dataframe(
        spark,
        [(None,), ([],), ([token_id, None, -1, token_id],)],
        "token_ids array<int>",
    )
    assert collect_row_counts(decode(df, vocabulary)) == Counter(
        [(b"",), (b"",), ("a\ufffd\ufffda".encode(),)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_input_without_words(spark, vocabulary, rows):
    result = decode(encode(create_documents_df(spark, rows), vocabulary), vocabulary)
    assert collect_row_counts(result) == Counter((doc_id, b"") for doc_id, _ in rows)


def test_encode_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="no token"):
        encode(create_documents_df(spark, []), Vocabulary({b"a": 0}))
