"""Offline tests for the model adapters. The API key, prompts and responses are synthetic."""

import io
import json
import pickle
from unittest import mock
from urllib.error import HTTPError

import numpy as np
import pytest

from pitlake.models.adapters import ChatJudge, OnnxEmbedder
from pitlake.models.endpoints import (
    Endpoint,
    EndpointChat,
    EndpointEmbedder,
    EndpointSetupError,
)
from pitlake.models.interfaces import Reply, Verdicts

ENDPOINT = Endpoint("https://models.example.org/v1/", "made-up-key", pauses=(0, 0))
VOCABULARY = {"[UNK]": 0, "[CLS]": 1, "lap": 2, "pit": 3}


def mock_service(*responses):
    """Patch ``urlopen`` so that each request gets the next JSON body or HTTP error status."""
    side_effects = [
        (
            HTTPError("", resp, "", {}, None)
            if isinstance(resp, int)
            else io.BytesIO(json.dumps(resp).encode())
        )
        for resp in responses
    ]
    return mock.patch("urllib.request.urlopen", side_effect=side_effects)


def completion(text):
    return {
        "choices": [{"message": {"content": text}}],
        "usage": {"prompt_tokens": 9, "completion_tokens": 2},
    }


def test_chat_request_retries_transient_errors():
    with mock_service(429, 503, completion("Ann")) as urlopen:
        assert EndpointChat(ENDPOINT, "small").reply(
            "Be brief.", "Who won?", 50
        ) == Reply("Ann", 9, 2)
    [request] = urlopen.call_args.args
    assert request.full_url == "https://models.example.org/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer made-up-key"
    assert {"model": "small", "max_tokens": 50}.items() <= json.loads(
        request.data
    ).items()
    assert "made-up-key" not in repr(ENDPOINT)


@pytest.mark.parametrize(
    ("statuses", "error"),
    [([400], OSError), ([500] * 3, OSError), ([401], EndpointSetupError)],
)
def test_raises_on_non_retryable_error_or_exhausted_retries(statuses, error):
    with mock_service(*statuses), pytest.raises(error):
        EndpointChat(ENDPOINT, "small").reply("", "", 1)


def test_embeddings_preserve_input_order():
    first_response = {
        "data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]
    }
    with mock_service(first_response, {"data": [{"index": 0, "embedding": [3]}]}):
        assert EndpointEmbedder(ENDPOINT, "wide", texts_per_request=2).embed(
            list("abc")
        ).tolist() == [[1], [2], [3]]


def test_chat_judge_parses_yes_no_and_ambiguous_replies():
    judge = ChatJudge(EndpointChat(ENDPOINT, "strict"))
    with mock_service(*map(completion, ["Yes.", '"no"', "Not sure", "yes", "yes"])):
        assert judge.mark("Who?", "Ann", "Ann", "Ann won.") == Verdicts(
            True, False, None
        )
        assert judge.mark("Who?", "Ann", "Ann", None) == Verdicts(True, True, None)


def encode_protobuf(*fields):
    """Encode ``(number, value)`` fields as a protobuf message. Integers and lengths must be below 2**14."""

    def encode_varint(n):
        return bytes([n] if n < 128 else [n & 127 | 128, n >> 7])

    def encode_field(number, value):
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(number, value) for number, value in fields)


def build_one_hot_encoder():
    """Build a serialized ONNX model that one-hot encodes tokens with an identity matrix lookup."""
    size = len(VOCABULARY)
    float_type = 1
    long_type = 7
    table = encode_protobuf(
        (1, size),
        (1, size),
        (2, float_type),
        (8, b"table"),
        (9, np.eye(size, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    graph_input, graph_output = (
        encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )
        for name, elem_type in [(b"input_ids", long_type), (b"vectors", float_type)]
    )
    graph = encode_protobuf(
        (1, gather_node),
        (2, b"encoder"),
        (5, table),
        (11, graph_input),
        (12, graph_output),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_embedder_handles_text_longer_than_context_window(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_one_hot_encoder())

    model = OnnxEmbedder(
        "tiny",
        str(tmp_path / "model.onnx"),
        str(tmp_path / "tokenizer.json"),
        4,
        windows_per_call=2,
    )
    expected = np.array([[0, 3 / 10, 6 / 10, 1 / 10], [0, 1, 0, 0]])
    assert model.embed(["lap " * 6 + "pit", ""]) == pytest.approx(expected)
    assert pickle.loads(pickle.dumps(model)).embed([""]) == pytest.approx(expected[1:])
