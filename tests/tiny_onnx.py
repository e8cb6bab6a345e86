"""A minimal ONNX classifier for tests that computes logits by summing token weights."""

import numpy as np


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def build_token_sum_model(weights: np.ndarray) -> bytes:
    """Build a serialized ONNX model from ``weights``, which has one row per token ID and one column per label."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    def encode_node(
        op_type: str, inputs: list[str], output: str, *attribute_fields
    ) -> bytes:
        attributes = (
            [(5, _encode_message(*attribute_fields))] if attribute_fields else []
        )
        return _encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
        )

    dims = [(1, size) for size in weights.shape]
    weight_tensor = _encode_message(
        *dims, (2, float_type), (8, "table"), (9, weights.astype("<f4").tobytes())
    )
    graph = _encode_message(
        (1, encode_node("Gather", ["table", "input_ids"], "per_token")),
        (
            1,
            encode_node(
                "Cast", ["attention_mask"], "mask", (1, "to"), (3, float_type), (20, 2)
            ),
        ),
        (
            1,
            encode_node(
                "Einsum",
                ["mask", "per_token"],
                "logits",
                (1, "equation"),
                (4, "bt,btl->bl"),
                (20, 3),
            ),
        ),
        (2, "token_sum"),
        (5, weight_tensor),
        (11, encode_value_info("input_ids", int64_type)),
        (11, encode_value_info("attention_mask", int64_type)),
        (12, encode_value_info("logits", float_type)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
