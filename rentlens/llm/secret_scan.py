"""Secret scanning with regex patterns, plus a conditional random field (CRF) for secrets the patterns miss.

A token is a run of letters and digits. The CRF assigns each token a BIO (begin, inside, outside) tag based on its
shape, the surrounding words and punctuation, and the inferred file type.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import crf
from rentlens.llm.blocks import TextBlock, build_byte_lookup, map_blocks

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
CRF_KIND = "crf"
FEATURE_BITS = 18

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_TOKEN_BYTES = build_byte_lookup(
    (string.ascii_letters + string.digits).encode(), non_ascii=True
)
# One bit per class: digit, lowercase hex, uppercase hex, other lowercase, other uppercase and non-ASCII.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_CHAR_CLASS_BITS = sum(
    build_byte_lookup(chars.encode()) << bit for bit, chars in enumerate(_CHAR_CLASSES)
)
_CHAR_CLASS_BITS = (
    _CHAR_CLASS_BITS + (build_byte_lookup(b"", non_ascii=True) << len(_CHAR_CLASSES))
).astype(np.uint8)
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 8, 11, 15, 19, 23, 31, 47], np.arange(64)
).astype(np.uint32)


@dataclass(frozen=True)
class SecretTagger:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = 3000) -> "SecretTagger":
        """Train on at most `max_examples` short passages (text, spans), with span start and end in code points.

        Passages with an unlabelled regex match are dropped because they would introduce label noise.
        A model trained on no examples tags nothing.
        """
        rows = (
            examples.select("text", "spans")
            .dropna()
            .orderBy(F.xxhash64("text"))
            .limit(max_examples)
            .collect()
        )
        rows = [row for row in rows if _labels_cover_patterns(row.text, row.spans)]
        block = TextBlock(pa.array([row.text for row in rows] or [""]))
        starts, ends, bounds = block.tokens(_TOKEN_BYTES)
        if not len(starts):
            return cls(
                np.zeros((3, 1 << FEATURE_BITS), np.float32),
                np.zeros((3, 3)) - [0, 1, 1],
            )
        tags = np.full(len(starts), crf.OUTSIDE)
        for row, offset in zip(rows, block.offsets):
            for span in row.spans:
                start_idx, end_idx = np.searchsorted(
                    starts, [offset + len(row.text[:pos].encode()) for pos in span]
                )
                tags[start_idx:end_idx] = np.where(
                    np.arange(end_idx - start_idx), crf.INSIDE, crf.BEGIN
                )
        lengths = np.diff(bounds)
        return cls(
            *crf.train(
                extract_token_features(block, starts, ends, bounds),
                tags,
                lengths[lengths > 0],
                1 << FEATURE_BITS,
            )
        )

    def spans(self, spark: SparkSession, text: Column) -> Column:
        """Return detected secrets as (kind, start, end) in code points, end exclusive, sorted by start and then kind.

        A regex span covers the whole match; matches are leftmost and do not overlap within a kind. CRF spans are added
        unless contained in a regex span. Null text has no spans, and texts are never truncated.
        """
        model_bc = spark.sparkContext.broadcast((self.weights, self.transitions))
        schema = "array<struct<kind: string, start: long, end: long>>"
        return map_blocks(
            lambda texts: _detect_secret_spans(texts, *model_bc.value),
            schema,
            F.make_valid_utf8(text),
        )


def scan_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Return doc_id and secret `spans` for every row, including null or duplicate ids. Other columns are ignored."""
    return docs.select(
        "doc_id", tagger.spans(docs.sparkSession, F.col("text")).alias("spans")
    )


def find_pattern_spans(text: str, kind: str) -> list[tuple[str, int, int]]:
    pattern, group, min_length = PATTERNS[kind]
    return [
        (kind, *match.span())
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def _labels_cover_patterns(text: str, spans: list[tuple[int, int]]) -> bool:
    matches = (span for kind in PATTERNS for span in find_pattern_spans(text, kind))
    return all(
        any(start < span_end and span_start < end for span_start, span_end in spans)
        for _, start, end in matches
    )


def extract_token_features(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return hashed features indexed by [template, token]. Context features never cross text boundaries."""
    data = block.data
    counts = np.diff(bounds)
    char_classes = _CHAR_CLASS_BITS.take(block.data)
    first_tokens = bounds[:-1][counts > 0]
    last_tokens = bounds[1:][counts > 0] - 1

    def shift(values: np.ndarray, step: int) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[last_tokens if step > 0 else first_tokens] = 0
        return shifted

    class_masks = np.bitwise_or.reduceat(char_classes, starts).astype(np.uint32)
    shape = class_masks << 4 | _LENGTH_BUCKETS.take(ends - starts, mode="clip")
    word = block.lowered().hashes(starts, ends).astype(np.uint32)
    separator = np.minimum(starts - np.roll(ends, 1), 5).astype(np.uint32)
    previous_end = np.roll(ends, 1)
    # Encode the separator before each token as its length and its first, middle and last bytes.
    for position in (previous_end, (previous_end + starts - 1) // 2, starts - 1):
        separator = separator << 8 | data.take(position)
    separator[first_tokens] = 0

    sizes = np.diff(block.offsets)
    n_code_chars = np.diff(
        np.searchsorted(
            np.flatnonzero(build_byte_lookup(b"=:;{}_").take(data)), block.offsets
        )
    )
    n_digit_tokens = np.diff(np.searchsorted(np.flatnonzero(class_masks & 1), bounds))
    file_type = 3 * np.digitize(n_code_chars / sizes, [0.02, 0.06]) + np.digitize(
        n_digit_tokens / (counts + 1), [0.3, 0.6]
    )
    file_type = np.repeat(file_type.astype(np.uint32), counts)

    previous_word = shift(word, -1)
    has_digit = class_masks & 1
    templates = (
        shape,
        word,
        previous_word + has_digit,
        shift(previous_word, -1) + has_digit,
        shift(word, 1),
        separator,
        shift(separator, 1),
        shift(shape, -1),
        shift(shape, 1),
        file_type << 6 | class_masks,
    )
    features = np.empty((len(templates), len(starts)), np.intp)
    for i, values in enumerate(templates):
        features[i] = (values * np.uint32(17) + np.uint32(i)) * np.uint32(
            0x9E3779B1
        ) >> (32 - FEATURE_BITS)
    return features


def _detect_secret_spans(
    texts: pa.Array, weights: np.ndarray, transitions: np.ndarray
) -> pa.Array:
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _, _) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += find_pattern_spans(texts[row].as_py(), kind)
    for row, start, end in _predict_crf_spans(TextBlock(texts), weights, transitions):
        spans_by_row[row].append((CRF_KIND, start, end))
    return pa.array(
        [_resolve_overlapping_spans(spans) for spans in spans_by_row],
        pa.list_(_SPAN_TYPE),
    )


def _resolve_overlapping_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    resolved, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != CRF_KIND or end > max_end:
            resolved.append((kind, start, end))
        max_end = max(max_end, end)
    return resolved


def _predict_crf_spans(
    block: TextBlock, weights: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (row, start, end) for each secret the CRF predicts, with offsets in code points."""
    starts, ends, bounds = block.tokens(_TOKEN_BYTES)
    if not len(starts):
        return []
    tags = crf.decode(
        crf.compute_emissions(
            weights, extract_token_features(block, starts, ends, bounds)
        ),
        transitions,
        np.diff(bounds),
    )
    starts, ends = (
        starts[tags == crf.BEGIN],
        ends[(tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)],
    )
    rows = block.owners(starts)
    continuations = np.flatnonzero(block.data & 0xC0 == 0x80)
    offsets, starts, ends = (
        pos - np.searchsorted(continuations, pos)
        for pos in (block.offsets[rows], starts, ends)
    )
    return list(
        zip(rows.tolist(), (starts - offsets).tolist(), (ends - offsets).tolist())
    )
