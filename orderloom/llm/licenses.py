"""License detection with priority-ordered signature rules.

Rules are regular expressions over a text's words, lowercased and joined by single spaces, so comment markers, line
breaks and punctuation are ignored. Each rule specifies a keyword that all its matches contain. A single
Aho-Corasick pass finds the keywords in a text, and only the corresponding rules are run.

Detections often overlap: "GNU Lesser General Public License" contains the name of another license. A detection
inside a longer one is suppressed, and remaining overlaps are resolved in favor of the earlier rule.
"""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import ALPHANUMERIC, split_words, apply_text_udf

DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
SCAN_SCHEMA = """n_words long, detections array<struct<
    start: long, stop: long, label: string, kind: string, confidence: double, suppressed: boolean>>"""


class Rule(NamedTuple):
    """A rule whose ``pattern`` matches whole words. Every match must contain ``keyword`` at the start of a word."""

    label: str
    keyword: str
    pattern: str
    kind: str
    confidence: float


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format described in ``licenses.rules``."""
    rules, macros, section = [], {}, ()
    for line in map(str.strip, text.splitlines()):
        if header := re.fullmatch(r"\[(\w+) ([\d.]+)]", line):
            section = (header[1], float(header[2]))
        elif line and not line.startswith("#"):
            *names, pattern = re.split(r" {2,}", line)
            pattern = re.sub(r"<[A-Z_]+>", lambda match: macros[match[0]], pattern)
            if section:
                rules.append(Rule(*names, pattern, *section))
            else:
                macros[names[0]] = f"(?:{pattern})"
    return rules


def load_default_rules() -> list[Rule]:
    """Load the bundled rules in priority order."""
    return parse_rules(Path(__file__).with_suffix(".rules").read_text(encoding="utf-8"))


class Match(NamedTuple):
    """A word span ``[start, stop)`` matched by the rule at index ``rule``."""

    start: int
    stop: int
    rule: int


def resolve_overlaps(matches: Iterable[Match]) -> set[Match]:
    """Drop matches contained in a longer one, then resolve the remaining overlaps by rule priority."""
    outermost, max_stop = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.stop, match.rule)
    ):
        if match.stop > max_stop:
            outermost.append(match)
            max_stop = match.stop

    selected = set()
    covered = np.zeros(max_stop, bool)
    for match in sorted(outermost, key=lambda match: (match.rule, match.start)):
        if not covered[match.start : match.stop].any():
            covered[match.start : match.stop] = True
            selected.add(match)
    return selected


class Scanner:
    """Compiled license rules with a keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        # The prefilter reads UTF-8 bytes as Latin-1 characters.
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            keyword = f" {rule.keyword}".encode().decode("latin-1")
            self._keywords.add_word(
                keyword, (*self._keywords.get(keyword, ()), rule_index)
            )
        self._keywords.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and detections for each text."""
        words = split_words(texts, ALPHANUMERIC)
        # Prepend a space so that each word's offset points to the space before it.
        content = b" " + words.data.tobytes()
        byte_offsets = words.starts[words.first].tolist()
        word_offsets = words.first.tolist()
        detections = [
            self._detections(
                content[byte_offsets[row] : byte_offsets[row + 1] + 1],
                words.starts[word_offsets[row] : word_offsets[row + 1] + 1],
            )
            for row in range(len(texts))
        ]
        fields = [np.diff(words.first), pa.array(detections, pa.list_(DETECTION_TYPE))]
        return pa.StructArray.from_arrays(fields, ["n_words", "detections"])

    def _detections(self, text: bytes, starts: np.ndarray) -> list[tuple]:
        keyword_hits = (
            self._keywords.iter(text.decode("latin-1")) if self._rules else ()
        )
        matches = sorted(
            Match(
                *starts.searchsorted(starts[0] + regex_match.span()).tolist(),
                rule_index,
            )
            for rule_index in {
                rule_index
                for _, rule_indices in keyword_hits
                for rule_index in rule_indices
            }
            for regex_match in self._patterns[rule_index].finditer(text)
        )
        selected = resolve_overlaps(matches)
        return [
            (
                match.start,
                match.stop,
                rule.label,
                rule.kind,
                rule.confidence,
                match not in selected,
            )
            for match in matches
            for rule in [self._rules[match.rule]]
        ]


def _unsuppressed_detection_field(field: str) -> Column:
    return F.expr(f"filter(detections, detection -> NOT detection.suppressed).{field}")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan full texts for licenses using ``rules`` in priority order, or the default rules if omitted.

    Returns one row per input row: ``doc_id``, ``n_words``, all ``detections`` (start, stop, label, kind, confidence,
    suppressed) with 0-based word offsets, the sorted ``labels`` of the unsuppressed detections, and their highest
    confidence as ``score``. Texts with no detections, including null texts, get empty lists and a score of 0.
    """
    scanner = Scanner(load_default_rules() if rules is None else rules)
    scanned = docs.select(
        "doc_id", apply_text_udf(scanner.scan, SCAN_SCHEMA, "text").alias("scan")
    ).select("doc_id", "scan.*")
    labels = F.array_sort(F.array_distinct(_unsuppressed_detection_field("label")))
    score = F.coalesce(
        F.array_max(_unsuppressed_detection_field("confidence")), F.lit(0.0)
    )
    return scanned.withColumns({"labels": labels, "score": score})
