"""Generate a small labeled dataset to bootstrap the PII tagger. All values are synthetic.

Rows are sentence templates filled with random values. Add labeled rows from your own corpus to improve accuracy on it.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Format symbols: 9 = digit, h = hex digit, x = alphanumeric, A = uppercase letter, w = word, W = capitalized word.
_PII_FORMATS = {
    "email": ("w@w.w", "w.w@w.w.w", "w.99@w9.w.w", "W.W@w.w", "w_w99@w-w.w", "w+w@w.w"),
    "ip": (
        "199.99.9.199",
        "99.199.199.9",
        "9.99.199.99",
        "hhhh:hhh:hhhh:9:hhhh:hh:hhhh:hhhh",
        "hhhh:hhh::hhhh:hh",
    ),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        *("+9 (999) 999-9999", "+99 99 9999 9999", "+99999999999"),
        *("(999) 999-9999", "999-999-9999", "999.999.9999"),
    ),
    "phone after a cue": (
        "9999999999",
        "999 9999 9999",
        "99 99 99 99 99",
        "9999/9999999",
        "(999) 999-9999",
    ),
    "secret": ("x" * 24, "x" * 36, "w_" + "x" * 30, "AAAA9" * 4),
    "secret after a cue": ("h" * 40, "h" * 18, "x" * 24, "w_" + "x" * 30, "xxxx9xxxxx"),
    "identity": ("999-99-9999",),
    "identity after a cue": ("999-99-9999", "A99999999", "AA" + "9" * 20, "999999999"),
    "name": ("W W", "W W", "W A. W", "W W-W"),
    "name after a title": ("W", "W W", "W W", "A. W"),
    "address": ("99 W", "999 W W", "9999 W", "9 W"),
}

# Hard negatives: values that resemble PII but are not.
_HARD_NEGATIVE_FORMATS = (
    *(
        "9.9",
        "9.99.9",
        "9999-99-99",
        "99/99/9999",
        "99:99:99",
        "9,999,999.99",
        "(9999)",
        "9999-9999",
        "999-999",
    ),
    *(
        "99",
        "9999",
        "999999",
        "9999999999",
        "+99",
        "9 + 9 = 99",
        "w = 99",
        'w = "w"',
        "w://w.w.w/w",
        "@w",
        "w.w",
    ),
    *(
        "W W",
        "W W W",
        "AAA W W, W 9.9.",
        "AA AA-AA 9.9.",
        "W, W",
        "W: W",
        "99 W W",
        "h" * 40,
        "x" * 8,
        "A. W",
    ),
)

# Template syntax: "{kind}" is a PII value of that kind, "{decoy}" is a hard negative, and "[a|b]" is a random choice.
_CONTEXT_TEMPLATES = (
    *(
        "{email}",
        "{ip}",
        "{card}",
        "{phone}",
        "{identity}",
        "{secret}",
        "{email}",
        "{phone}",
    ),
    "[Tel|Phone|fax|mobile|call|Call me at][|:|.] {phone after a cue}",
    '[token|api_key|secret|password|TOKEN][ = |=|: ]"{secret after a cue}"',
    "[token=|key: |password: |Bearer |secret is |pwd = ]{secret after a cue}",
    "[SSN|passport|IBAN|account][|:| number| no.] {identity after a cue}",
    "[Mr.|Mrs.|Dr.|Prof.|Sr.] {name after a title}",
    "[Ms|Dr|Herr|Frau|Mme] {name after a title}",
    "[my name is|Name:|Signed,|Author:|a patient named|Customer:|Attn:] {name}",
    "[|at |to ]{address}",
    "[version|ISBN|commit|sha|order|section|page][|:] {decoy}",
    "[the|a|this] [key|name|token|road|call|account|secret|author|street|miss] [is|of|to|was|and]",
    *["{decoy}"] * 6,
)

# Sampling weights for filler text. Runs of capitalized words are included so the tagger learns they are not PII.
_FILLER_WEIGHTS = {
    **{"w": 10, "w,": 2, "w. W": 3, "W": 4, "W. W.": 1, "w |": 1, "A.": 1, "w?!": 1},
    **{"W W W W W": 1, "A A A A A": 0.5},
}


def generate_training_data(
    spark: SparkSession, n_rows: int = 800, seed: int = 0
) -> DataFrame:
    """Return synthetic examples with ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``) columns."""
    rng = random.Random(seed)
    texts, spans = zip(*(_generate_example(rng) for _ in range(n_rows)))
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, span_type)})
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple]]:
    text, spans = _generate_filler(rng), []
    for template in rng.choices(_CONTEXT_TEMPLATES, k=3):
        expanded = re.sub(
            r"\[(.*?)]", lambda match: rng.choice(match[1].split("|")), template
        )
        prefix, _, slot, suffix = re.fullmatch(
            r"([^{]*)(\{(.*)})?(.*)", expanded
        ).groups()
        text += prefix
        if slot:
            value = _generate_value(
                rng,
                rng.choice(
                    _HARD_NEGATIVE_FORMATS if slot == "decoy" else _PII_FORMATS[slot]
                ),
            )
            value += (
                rng.choice([" Street", " Road", " Avenue", " Lane", " Ave"])
                if slot == "address"
                else ""
            )
            spans += (
                []
                if slot == "decoy"
                else [(slot.split()[0], len(text), len(text) + len(value))]
            )
            text += value
        # The end of a name would be ambiguous if another capitalized word followed it directly.
        sep = " w " if slot and slot.startswith("name") else " "
        text += (
            suffix
            + _generate_value(
                rng, rng.choice([sep, sep, sep, sep, ". ", ", ", "!! ", "\n"])
            )
            + _generate_filler(rng, 1)
        )
    use_uppercase = rng.random() < 0.2 and not any(
        kind in ("name", "address") for kind, _, _ in spans
    )
    return text.upper() if use_uppercase else text, spans


def _generate_filler(rng: random.Random, min_count: int = 0) -> str:
    formats = rng.choices(
        list(_FILLER_WEIGHTS), _FILLER_WEIGHTS.values(), k=rng.randint(min_count, 3)
    )
    return _generate_value(rng, "".join(f"{fmt} " for fmt in formats))


def _generate_value(rng: random.Random, fmt: str) -> str:
    alphabets = {
        "9": string.digits,
        "h": string.digits + "abcdef",
        "x": string.ascii_letters + string.digits,
        "A": string.ascii_uppercase,
    }

    def expand_symbol(symbol: str) -> str:
        if symbol in "wW":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
            return word.capitalize() if symbol == "W" else word
        return rng.choice(alphabets.get(symbol, symbol))

    return "".join(map(expand_symbol, fmt))
