import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from lendwheel.llm import queries
from lendwheel.llm.bpe import (
    SPLIT_PATTERN,
    decode_ids,
    apply_incremental_edit,
    encode_texts,
)
from lendwheel.llm.prefix_bpe import PrefixEncoder, parse_ranks
from lendwheel.llm.token_memo import TokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

FRAGMENTS = [*"  \n\t\u00a0\u2003'aé漢1!🙂", "'s", "the"]


@pytest.fixture(
    scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def ranks_file(request, tokenizer_dir):
    return f"{tokenizer_dir}/{request.param}"


def build_reference_encoder(ranks_file, pattern=SPLIT_PATTERN):
    ranks = parse_ranks(Path(ranks_file).read_bytes())
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def generate_random_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks_file):
    rng = random.Random(0)
    encode = build_reference_encoder(ranks_file)
    long_texts = [generate_text(20_000, 1), "a" * 20_001, "=" * 3_000 + " " * 500]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(generate_random_text(rng, 30) for _ in range(500)),
    ]
    df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    result = decode_ids(encode_texts(df, ranks_file), ranks_file).collect()
    assert len(result) == len(texts)
    for row in result:
        ids = encode(row.text or "")
        assert (row.ids, row.n_tokens, row.lane) == (
            pack_token_ids(ids),
            len(ids),
            "mine",
        )
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode(spark, tokenizer_dir):
    ranks_file = f"{tokenizer_dir}/{queries.BPE_RANKS_FILE}"
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "'s ".join(characters[i : i + 512]) for i in range(0, len(characters), 512)
    ]
    encode = build_reference_encoder(ranks_file)
    rows = encode_texts(documents(spark, enumerate(texts), 8), ranks_file).collect()
    assert [
        row.doc_id for row in rows if row.ids != pack_token_ids(encode(row.text))
    ] == []


def test_prefix_encoder_matches_tiktoken_after_append_and_truncate(ranks_file):
    encode = build_reference_encoder(ranks_file, "(?s).+")
    encoder = PrefixEncoder(parse_ranks(Path(ranks_file).read_bytes()))
    text = "thethereaaaaandining"
    for size in range(1, len(text) + 1):
        encoder.append(text[size - 1].encode())
        assert encoder.ids() == encode(text[:size])
    encoder.truncate(7)
    encoder.append(b"mostat")
    assert encoder.ids() == encode("thethermostat")


def test_incremental_edit_matches_full_reencoding(spark, ranks_file):
    rng = random.Random(1)
    encode = build_reference_encoder(ranks_file)
    rows = [("Hello wor", None, None, "ld", "Hello world"), (None, 5, 9, None, "")]
    for _ in range(1_000):
        text, replacement = generate_random_text(rng, 25), generate_random_text(rng, 3)
        start, end = sorted(rng.randint(0, len(text) + 1) for _ in range(2))
        rows.append(
            (text, start, end, replacement, text[:start] + replacement + text[end:])
        )
    schema = (
        "text string, edit_start int, edit_end int, replacement string, expected string"
    )
    edited_df = apply_incremental_edit(
        encode_texts(table(spark, rows, schema), ranks_file), ranks_file
    )
    assert [
        row
        for row in edited_df.collect()
        if row.ids != pack_token_ids(encode(row.expected))
    ] == []


def test_null_and_unknown_ids(spark, ranks_file):
    df = table(spark, [(None,), (pack_token_ids([4_000_000_000]),)], "ids binary")
    decoded = decode_ids(df, ranks_file).collect()
    assert sorted(row.decoded for row in decoded) == [b"", "\ufffd".encode()]
    assert encode_texts(documents(spark, []), ranks_file).collect() == []


def test_token_cache_is_correct_after_eviction():
    def encode_code_points(chunks):
        return np.array([ord(char) for char in "".join(chunks)]), np.array(
            list(map(len, chunks))
        )

    cache = TokenCache(encode_code_points, max_bytes=2_000)
    for seed in (1, 2, 1, 3, 2):
        words = generate_text(200, seed).split()
        ids, offsets = cache.encode(pa.array(words, pa.large_binary()))
        assert [
            "".join(map(chr, part)) for part in np.split(ids, offsets[1:-1])
        ] == words


def test_sample_data_round_trips(spark, medium_data, sample_texts, tokenizer_dir):
    encode = build_reference_encoder(f"{tokenizer_dir}/{queries.BPE_RANKS_FILE}")
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), text.encode())
            ),
        )
        for doc_id, text in sample_texts
        for ids in [encode(text)]
    ]
    assert sorted(queries.bpe_round_trip(spark, medium_data).collect()) == sorted(
        expected
    )
