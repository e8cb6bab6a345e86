"""Detect license names and notices in text, including reworded notices and those with placeholders filled in.

All templates are compiled into one suffix automaton, and each text is scanned in a single pass. This gives the
longest template match ending at each word. Phrases require a full match. For notices, long matches are chained in
template order, and a chain is reported if it meets the coverage threshold.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardmill.llm.arrays import lengths_to_offsets, concat_ranges
from wardmill.llm.automaton import SuffixAutomaton
from wardmill.llm.license_texts import BASE_PHRASES, LICENSE_NAMES, LICENSE_NOTICES
from wardmill.llm.texts import Texts, with_text_columns

_FINDINGS_TYPE = "array<struct<first_word: bigint, end_word: bigint, label: string, kind: string, coverage: double>>"

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Template:
    """A license text to search for. Kind ``notice`` allows partial matches; other kinds require a full match."""

    label: str
    text: str
    kind: str = "notice"


DEFAULT_TEMPLATES = tuple(
    Template(label, text, kind)
    for kind, entries in (
        ("base", BASE_PHRASES),
        ("name", LICENSE_NAMES),
        ("notice", LICENSE_NOTICES),
    )
    for label, text in entries
)


class Finding(NamedTuple):
    """A matched word range ``[first_word, end_word)`` and the fraction of the template it covers."""

    first_word: int
    end_word: int
    label: str
    kind: str
    coverage: float


class _MatchChain(NamedTuple):
    """One or more matches of a template, at increasing positions in both the text and the template."""

    covered: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """Matches texts against a compiled set of license templates.

    Notices are detected by chaining matches of at least ``min_match`` words, at most ``max_gap`` words apart in
    both text and template, and are reported if coverage reaches ``min_coverage``. The scanner is broadcast to
    every executor, so templates totaling more than ``max_words`` words (about 600 bytes per word) are rejected.
    """

    def __init__(
        self,
        templates: Sequence[Template] = DEFAULT_TEMPLATES,
        min_match: int = 4,
        max_gap: int = 25,
        min_coverage: float = 0.6,
        max_words: int = 500_000,
    ):
        words, offsets = _tokenize_words(
            Texts.of([template.text for template in templates])
        )
        self._sizes = np.diff(offsets).tolist()
        if not all(self._sizes) or len(words) > max_words:
            raise ValueError(
                f"Each template needs a word, and all together may have {max_words}."
            )
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage, self._shortest = min_coverage, min(
            [min_match, *self._sizes]
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [
                ids.tolist()
                for ids in np.split(encoded.indices.to_numpy(), offsets[1:-1])
            ]
        )

    def scan(self, texts: Texts) -> tuple[np.ndarray, list[list[Finding]]]:
        """Return the word count and sorted findings for each text."""
        tokens = Texts.joined(map(self._tokens, texts.parts()))
        findings = [[] for _ in range(len(texts))]
        matches = defaultdict(lambda: defaultdict(list))
        for text_idx, end, state, length, is_maximal in self._statistics(tokens):
            for template_idx in self._automaton.whole_sequences(state, length):
                size = self._sizes[template_idx]
                if (
                    self._templates[template_idx].kind != "notice"
                    or size < self._min_match
                ):
                    findings[text_idx].append(
                        self._finding(
                            template_idx, _MatchChain(size, end - size, end, size)
                        )
                    )
            if is_maximal and length >= self._min_match:
                for template_idx, template_end in self._automaton.occurrences(state):
                    if self._templates[template_idx].kind == "notice":
                        matches[text_idx][template_idx].append(
                            _MatchChain(length, end - length, end, template_end)
                        )
        for text_idx, matches_by_template in matches.items():
            findings[text_idx] += self._notices(matches_by_template)
        return np.diff(tokens.offsets), [
            sorted(text_findings) for text_findings in findings
        ]

    def _tokens(self, texts: Texts) -> Texts:
        """Map each word to its ID in the template vocabulary, or -1 if it is out of vocabulary."""
        words, offsets = _tokenize_words(texts)
        return Texts(
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy(), offsets
        )

    def _statistics(self, tokens: Texts) -> Iterator[tuple]:
        """Return ``(text_idx, end, state, length, is_maximal)`` for each match that meets the minimum length."""
        # Out-of-vocabulary words reset the automaton, so only runs of in-vocabulary words need to be scanned.
        runs = tokens.runs(tokens.units >= 0)
        is_long_enough = runs.ends - runs.starts >= self._shortest
        sizes = (runs.ends - runs.starts)[is_long_enough] + 1
        positions = concat_ranges(runs.starts[is_long_enough], sizes)
        stream = np.append(tokens.units, -1)[positions]
        stream[lengths_to_offsets(sizes)[1:] - 1] = -1
        states, lengths = np.array(
            self._automaton.matching_statistics(stream.tolist()), np.int64
        )
        hits = np.flatnonzero(lengths >= self._shortest)
        text_indices = np.searchsorted(tokens.offsets, positions[hits], "right") - 1
        ends = positions[hits] + 1 - tokens.offsets[text_indices]
        columns = (
            text_indices,
            ends,
            states[hits],
            lengths[hits],
            lengths[hits + 1] <= lengths[hits],
        )
        return zip(*(column.tolist() for column in columns))

    def _finding(self, template_idx: int, chain: _MatchChain) -> Finding:
        template = self._templates[template_idx]
        return Finding(
            chain.start,
            chain.end,
            template.label,
            template.kind,
            chain.covered / self._sizes[template_idx],
        )

    def _notices(
        self, matches_by_template: dict[int, list[_MatchChain]]
    ) -> list[Finding]:
        """Return notices that meet ``min_coverage``, resolving overlaps by highest matched minus missed word count."""
        candidates = [
            (
                self._sizes[template_idx] - 2 * chain.covered,
                self._finding(template_idx, chain),
            )
            for template_idx, matches in matches_by_template.items()
            for chain in self._chains(matches)
            if chain.covered >= self._min_coverage * self._sizes[template_idx]
        ]
        selected = []
        for _, finding in sorted(candidates):
            insert_idx = bisect_left(selected, finding)
            adjacent = selected[max(insert_idx - 1, 0) : insert_idx + 1]
            if all(
                other.end_word <= finding.first_word
                or finding.end_word <= other.first_word
                for other in adjacent
            ):
                selected.insert(insert_idx, finding)
        return selected

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match. ``matches`` must be in text order."""
        chains = []
        for match in matches:
            best = match
            for chain in reversed(chains):
                if chain.end < match.start - self._max_gap:
                    break
                gain = min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                if (
                    gain > 0
                    and match.template_end - match.covered - chain.template_end
                    <= self._max_gap
                ):
                    best = max(
                        best,
                        match._replace(covered=chain.covered + gain, start=chain.start),
                    )
            chains.append(best)
        return chains


def with_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``findings`` columns. Findings are sorted by position and use zero-based word offsets.

    Words are runs of ASCII letters, digits and any non-ASCII characters; only A-Z is lowercased. Null or empty
    texts have no words and no findings. Each row is scanned independently and in full, without a shuffle.
    Existing columns with the same names are replaced.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        scanner or LicenseScanner()
    )
    schema = f"n_words long, findings {_FINDINGS_TYPE}"
    return with_text_columns(
        docs, [text], schema, lambda texts: broadcast_scanner.value.scan(texts)
    )


def _tokenize_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offset into it."""
    is_word_byte = _IS_WORD_BYTE.take(texts.units)
    words = texts.runs(is_word_byte)
    normalized = Texts(
        _LOWER_CASE.take(texts.units[is_word_byte]),
        lengths_to_offsets(words.ends - words.starts),
    )
    return normalized.to_arrow(), words.offsets
