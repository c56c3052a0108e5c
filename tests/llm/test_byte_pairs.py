"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import random
from hashlib import sha256

import pytest
import tiktoken

from tests.comparison import assert_rows
from tillhouse.llm.byte_pairs import SPLIT_PATTERN, decode, encode, read_ranks
from tillhouse.llm.jobs import RANK_FILE, token_round_trip

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_job_matches_tiktoken(spark, corpus_dir, corpus_texts, tokenizer_dir):
    encoder = make_tiktoken_encoder(read_ranks(spark, f"{tokenizer_dir}/{RANK_FILE}"))

    def summarize_encoding(text):
        ids = encoder(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        token_round_trip(spark, corpus_dir),
        [(doc_id, *summarize_encoding(text)) for doc_id, text in corpus_texts.items()],
    )


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_special_characters_and_long_pretokens(
    spark, documents_of, tokenizer_dir, rank_file
):
    rng = random.Random(0)
    alphabet = (
        "aabest'  \n\t\r\x0b\x1c\x1f\x85\xa0 \u3000\u200b\ufeff12٣Ⅳ²é\u0301ß漢😀.!-\x00"
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        "a" * 5001,
        "=" * 4096,
        " " * 3000,
        "".join(rng.choices("etaoin", k=6000)),
        "<|endoftext|> I'LL we'll",
    ]
    texts += ["ab" * 63 + "c" * suffix_length for suffix_length in range(4)]
    texts.append(
        "".join(f"a{chr(code_point)}1{chr(code_point)} " for code_point in range(0x800))
    )
    ranks = read_ranks(spark, f"{tokenizer_dir}/{rank_file}")
    encoder = make_tiktoken_encoder(ranks)
    result = decode(encode(documents_of(texts), ranks), ranks).select(
        "token_ids", "decoded"
    )
    assert_rows(result, [(encoder(text), text.encode()) for text in texts])


def test_merges_lowest_rank_first_and_leftmost_on_ties(documents_of):
    ranks = BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258}
    result = encode(documents_of(["aaa", "abc", None]), ranks).drop("text")
    assert_rows(result, [(0, [257, 97]), (1, [97, 256]), (2, [])])


def test_unknown_token_ids_decode_to_null(frame):
    tokens_df = frame(
        enumerate([[104, 105], [], None, [104, None], [-1], [256]]),
        "id int, token_ids array<long>",
    )
    assert_rows(
        decode(tokens_df, BYTE_RANKS).select("id", "decoded"),
        enumerate([b"hi", b"", None, None, None, None]),
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(frame):
    docs = frame([("a", "old", None)] * 2, "text string, token_ids string, decoded int")
    assert_rows(decode(encode(docs, BYTE_RANKS), BYTE_RANKS), [("a", [97], b"a")] * 2)
    assert_rows(decode(encode(docs.limit(0), BYTE_RANKS), BYTE_RANKS), [])


def test_rejects_vocabulary_with_missing_bytes(documents_of):
    with pytest.raises(ValueError, match="256 bytes"):
        encode(documents_of(["a"]), {b"a": 0})
