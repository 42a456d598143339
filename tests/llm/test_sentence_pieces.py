import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pitlake.llm import queries
from pitlake.llm.sentence_pieces import (
    SPACE,
    Decoder,
    Encoder,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from pitlake.llm.viterbi import Segmenter, highest_total_score, merge_order
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    edge_case_rows,
    create_text_df,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir, create_df, rows_of


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def random_scores(rng, alphabet):
    pieces = {
        *alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(60)),
    }
    return {piece: -rng.randrange(1, 2**12) / 2**8 for piece in sorted(pieces)}


def test_pretrained_model_ids_match_sentencepiece(model, library):
    rng = random.Random(8)
    vocabulary = list(model.ids)
    texts = [
        "".join(rng.choices(vocabulary, k=rng.randrange(30))).replace(SPACE, " ")
        for _ in range(2_000)
    ]
    texts += [
        "".join(rng.choices(" \n\t=-*.aeé0🏁\x00𒀀", k=rng.randrange(60)))
        for _ in range(2_000)
    ]
    texts += [
        f"{character * count}x" for character in " =-a" for count in range(70)
    ] + ["<s> <unk> <0x41>"]
    assert Encoder(model)(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(3))
def test_custom_model_ids_match_sentencepiece(tmp_path, kind, seed):
    rng, proto = random.Random(seed), ModelProto()
    proto.trainer_spec.model_type = kind
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in random_scores(rng, f"ab{SPACE}").items():
        proto.pieces.add(piece=piece, score=score)
    (tmp_path / "own.model").write_bytes(proto.SerializeToString())
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(80))) for _ in range(500)]
    encoded = Encoder(load_piece_model(str(tmp_path / "own.model")))(
        pa.array(texts)
    ).to_pylist()
    assert encoded == SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    ).encode(texts)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(tmp_path, kind):
    rng = random.Random(11)
    proto = ModelProto()
    user_pieces = ["<sep>", "<sep>+", "(.*)", "abba", f"{SPACE}é"]
    proto.trainer_spec.model_type = kind
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in user_pieces:
        proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    for piece, score in random_scores(rng, f"ab{SPACE}").items():
        if piece not in user_pieces:
            proto.pieces.add(piece=piece, score=score)
    (tmp_path / "own.model").write_bytes(proto.SerializeToString())
    custom_model = load_piece_model(str(tmp_path / "own.model"))
    processor = SentencePieceProcessor(model_proto=custom_model.serialized)
    texts = [
        "".join(rng.choices([*"aabb +é", "<sep>", "<se", "(.*)"], k=rng.randrange(20)))
        for _ in range(500)
    ]
    encoded = Encoder(custom_model)(pa.array(texts))
    assert encoded.to_pylist() == processor.encode(texts)
    assert Decoder(custom_model)(encoded).cast(
        pa.string()
    ).to_pylist() == processor.decode(encoded.to_pylist())


def test_segmentation_maximizes_total_score():
    rng = random.Random(9)
    scores = random_scores(rng, "abc")

    def enumerate_scores(text):
        ends = [end for end in range(1, len(text) + 1) if text[:end] in scores]
        return (
            [
                scores[text[:end]] + suffix_score
                for end in ends
                for suffix_score in enumerate_scores(text[end:])
            ]
            if text
            else [0]
        )

    for text in ("".join(rng.choices("abc", k=14)) for _ in range(50)):
        pieces = list(Segmenter(scores, highest_total_score(scores)).pieces(text))
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            text,
            max(enumerate_scores(text)),
        )


@pytest.mark.parametrize("rule", [highest_total_score, merge_order])
def test_emits_pieces_incrementally_from_unbounded_stream(rule):
    rng = random.Random(10)
    read_counter = itertools.count(1)
    scores = random_scores(rng, "abc")
    stream = (rng.choice("abc") for _ in read_counter)
    pieces = list(
        itertools.islice(Segmenter(scores, rule(scores)).pieces(stream), 5_000)
    )
    assert next(read_counter) - len("".join(pieces)) < 50


def test_segmentation_is_optimal_when_paths_never_converge():
    scores = {"a": -2.0, "aa": -1.0}
    assert (
        list(Segmenter(scores, highest_total_score(scores)).pieces("a" * 200_001))
        == ["a"] + ["aa"] * 100_000
    )


def test_sample_documents_round_trip(spark, library):
    texts = dict(
        rows_of(
            queries.read_table(spark, data_dir(), "documents").select("doc_id", "text")
        )
    )
    expected = [
        (doc_id, ids, True, len(ids))
        for doc_id, ids in zip(texts, library.encode([*texts.values()]), strict=True)
    ]
    assert_rows(queries.tokenized_documents(spark, data_dir()), expected)


def test_handles_edge_case_rows(spark, model, library):
    rows = [*edge_case_rows(), (10, f" a{SPACE}b ")]
    encoded_df = encode_pieces(
        with_colliding_columns(create_text_df(spark, rows)), model
    )
    assert_colliding_columns_preserved(encoded_df)
    expected = [
        (doc_id, library.encode(text or ""), (text or "").replace(SPACE, " "))
        for doc_id, text in rows
    ]
    assert_rows(
        encoded_df.select(
            "doc_id", "token_ids", decode_pieces(F.col("token_ids"), model)
        ),
        expected,
    )
    assert_rows(queries.with_verified_tokens(create_text_df(spark, [])), [])


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    [word_id], unknown_text, lead_byte_id = (
        library.encode("the"),
        library.decode([model.unknown_id]),
        model.byte_ids[0xC3],
    )
    cases = [
        (None, ""),
        ([library.bos_id(), word_id, None, word_id, library.eos_id()], "the the"),
        ([-1, 10**6, word_id], f"{unknown_text}{unknown_text} the"),
        ([word_id, lead_byte_id], "the\N{REPLACEMENT CHARACTER}"),
    ]
    ids_df = create_df(spark, cases, "ids array<int>, text string")
    assert_rows(ids_df.select("ids", decode_pieces(F.col("ids"), model)), cases)


def test_encoder_cache_is_compact_and_eviction_preserves_ids(
    model, library, monkeypatch
):
    monkeypatch.setattr("pitlake.llm.sentence_pieces._REMEMBERED_STRETCHES", 150)
    rng, encoder = random.Random(8), Encoder(model)
    for _ in range(12):
        texts = [
            " ".join("".join(rng.choices("aerst", k=4)) for _ in range(20))
            for _ in range(3)
        ] + ["", "e" * 99]
        assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)
        assert 0 < encoder._stretches.nbytes + encoder._stretch_ids.nbytes < 150 * 48
