from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from nightledger.llm import queries, word_cache
from nightledger.llm.defaults import PIECE_MODEL, get_tokenizer_path
from nightledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    load_sample_rows,
    add_conflicting_columns,
)

# Characters that NFKC-based normalization expands, composes, deletes or replaces with spaces.
EDGE_CASE_CHARS = "ae  \t▁\u0301\u0323\u0308ｶﾞ㍿ﷺ¨\u3000\u200b\x01\u1100\u1161\u11a8ÅẞΣ"


def build_model_with_normalizer(rule: str | None, **normalizer_options: bool) -> bytes:
    """Return the public model, overriding its normalizer with a built-in rule if one is given."""
    model = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    if rule is None:
        return model
    normalizer = SentencePieceNormalizer(
        rule_name=rule, escape_whitespaces=True, **normalizer_options
    )
    spec = normalizer.serialized_normalizer_spec()
    length_varint = [
        len(spec) & 0x7F | 0x80,
        len(spec) >> 7 & 0x7F | 0x80,
        len(spec) >> 14,
    ]
    return model + bytes([0x1A, *length_varint]) + spec


@pytest.mark.parametrize(
    ("rule", "prefix", "trimmed"),
    [
        (None, True, False),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc_cf", False, False),
        ("nfkc", True, False),
    ],
)
def test_ids_and_spans_match_sentencepiece(monkeypatch, rule, prefix, trimmed):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    model = build_model_with_normalizer(
        rule, add_dummy_prefix=prefix, remove_extra_whitespaces=trimmed
    )
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    rng = Random(13)
    for alphabet in (EDGE_CASE_CHARS, "".join(EDGE_CASE_TEXTS[1:]), EDGE_CASE_CHARS):
        random_texts = (
            "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(700)
        )
        texts = [*EDGE_CASE_TEXTS[1:], *random_texts]
        for text, ids, starts, ends in zip(texts, *codec.encode(texts), strict=True):
            expected = reference.encode(text.encode(), return_type="offset_mapping")
            assert ids.tolist() == expected["ids"], ascii(text)
            assert (
                list(zip(starts.tolist(), ends.tolist())) == expected["offsets"]
            ), ascii(text)


def test_spans_cover_text_and_ids_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(Random(14), 100_000)]
    model_path = get_tokenizer_path(PIECE_MODEL)
    docs_df = add_conflicting_columns(
        documents(spark, texts), "ids", "decoded", "piece"
    )
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(docs_df.union(docs_df), model_path), model_path)
    )
    assert rows[::2] == rows[1::2]
    for row, text in zip(rows[::2], (text or "" for text in texts), strict=True):
        text_bytes = text.encode()
        assert (
            b"".join(
                text_bytes[start:end] for start, end in zip(row["starts"], row["ends"])
            )
            == text_bytes
        )
        assert (row["decoded"], row["piece"]) == (text.replace("▁", " "), "clash")


def test_handles_empty_input_and_null_ids(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    assert encode_pieces(documents(spark, []), model_path).isEmpty()
    null_ids_df = spark.range(1).select(lit(None).cast("array<int>").alias("ids"))
    assert decode_pieces(null_ids_df, model_path).first().decoded == ""


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="fall back to bytes"):
        PieceCodec(build_model_with_normalizer(None) + b"\x12\x03\x98\x02\x00")


def test_query_digests_match_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = collect_sorted_by_id(queries.piece_round_trip(spark, sample_dir))
    for row, doc in zip(rows, load_sample_rows(sample_dir), strict=True):
        ids = reference.encode(doc["text"])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (
            row["decoded_sha256"] == sha256(reference.decode(ids).encode()).hexdigest()
        )
