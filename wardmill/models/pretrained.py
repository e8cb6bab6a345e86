"""Pretrained text classifiers in ONNX format."""

import hashlib
import json
import re
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession

from wardmill.models.text import BatchModel
from wardmill.models.tokenizing import Vocabulary

# Size limit for a single-file ONNX model.
MAX_NETWORK_BYTES = 2 << 30

_MAX_CACHED_SESSIONS = 4
_session_cache = {}


def load_pretrained_classifier(
    folder: str, max_tokens: int = 512, batch_size: int = 32
) -> BatchModel:
    """Load a classifier from a local folder, deriving the model name from the folder name.

    The folder must contain ``model.onnx``, ``tokenizer.json``, and ``config.json`` with the labels in ``id2label``.
    """
    root = Path(folder)
    config = json.loads((root / "config.json").read_text())
    labels = [
        config["id2label"][str(label_id)].lower()
        for label_id in range(len(config["id2label"]))
    ]
    vocabulary = Vocabulary.from_file(
        root / "tokenizer.json", pad_id=config.get("pad_token_id") or 0
    )
    network = (root / "model.onnx").read_bytes()
    return build_onnx_classifier(
        re.sub(r"\W", "_", root.name),
        labels,
        network,
        vocabulary,
        max_tokens,
        batch_size,
    )


def build_onnx_classifier(
    name: str,
    labels: Sequence[str],
    network: bytes,
    vocabulary: Vocabulary,
    max_tokens: int = 512,
    batch_size: int = 32,
) -> BatchModel:
    """Build a text classifier from a serialised ONNX model of at most ``MAX_NETWORK_BYTES``.

    Texts longer than ``max_tokens`` are not truncated: they are scored in consecutive windows, and the logits are
    combined as a length-weighted average. Inference runs on a GPU if Spark has assigned one to the task.
    """
    if len(network) > MAX_NETWORK_BYTES:
        raise ValueError(
            f"A network of {len(network)} bytes is too large to broadcast."
        )
    broadcast_network = SparkSession.active().sparkContext.broadcast(network)
    load = partial(
        _load,
        hashlib.sha256(network).digest(),
        broadcast_network,
        vocabulary,
        max_tokens - 2,
        batch_size,
    )
    return BatchModel(name, labels, load, batch_size)


def _get_or_create_session(model_id: bytes, network: Broadcast):
    """Return this Python worker's inference session for the model and device.

    The most recently created sessions are cached for reuse across tasks.
    """
    import onnxruntime

    task_context = TaskContext.get()
    gpus = task_context.resources().get("gpu")
    gpu = (
        gpus.addresses[0]
        if gpus and "CUDAExecutionProvider" in onnxruntime.get_available_providers()
        else None
    )
    if (model_id, gpu) not in _session_cache:
        if len(_session_cache) == _MAX_CACHED_SESSIONS:
            del _session_cache[next(iter(_session_cache))]
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus()
        gpu_providers = [("CUDAExecutionProvider", {"device_id": gpu})] if gpu else []
        providers = [*gpu_providers, "CPUExecutionProvider"]
        _session_cache[model_id, gpu] = onnxruntime.InferenceSession(
            network.value, options, providers
        )
    return _session_cache[model_id, gpu]


def _load(
    model_id: bytes,
    network: Broadcast,
    vocabulary: Vocabulary,
    window: int,
    batch_size: int,
) -> Callable[[list[str]], np.ndarray]:
    session = _get_or_create_session(model_id, network)

    def run_batch(windows: list[list[int]]) -> np.ndarray:
        input_ids = np.full(
            (len(windows), max(map(len, windows))), vocabulary.pad_id, np.int64
        )
        attention_mask = np.zeros_like(input_ids)
        for row, tokens in enumerate(windows):
            input_ids[row, : len(tokens)], attention_mask[row, : len(tokens)] = (
                tokens,
                1,
            )
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        return session.run(
            None,
            {
                input_spec.name: inputs[input_spec.name]
                for input_spec in session.get_inputs()
            },
        )[0]

    def predict(texts: list[str]) -> np.ndarray:
        windows, window_offsets = [], []
        for tokens in vocabulary.tokenize(texts):
            window_offsets.append(len(windows))
            for start in range(0, max(len(tokens), 1), window):
                windows.append(
                    [
                        vocabulary.start_id,
                        *tokens[start : start + window],
                        vocabulary.separator_id,
                    ]
                )
        logits = np.concatenate(
            [
                run_batch(windows[i : i + batch_size])
                for i in range(0, len(windows), batch_size)
            ]
        )
        lengths = np.array([[len(tokens)] for tokens in windows])
        return np.add.reduceat(logits * lengths, window_offsets) / np.add.reduceat(
            lengths, window_offsets
        )

    return predict
