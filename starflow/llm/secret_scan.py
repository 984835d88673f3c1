"""Detect credentials with regex patterns and a compression-based novelty score.

A value next to a keyword such as "token" may be a variable, a placeholder or a real secret. The first
two consist of words that also occur in the surrounding code or a dictionary of identifiers, so
zstandard compresses them well. A real secret is nearly incompressible.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import map_texts
from starflow.llm.columns import with_fields


class SecretPattern(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", group=0, min_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", group=0, min_length=16),
)
NOVEL = "novel"

# Common words in variable names and placeholders near credentials.
IDENTIFIERS = """
    access account address admin algorithm api app application args array attribute auth
    authentication authorization aws base bearer body bucket buffer builder bytes cache callback
    certificate change changeme check cipher class client cloud code config configuration confirm
    connection const content context cookie count create credential credentials current data
    database decode decrypt default demo description development digest dummy empty encode encoded
    encrypt encrypted encryption endpoint enter entry env environ environment error example expired
    expires factory fake false fetch field file form format from function generate get getenv github
    goes google handler hash hashed header headers here hidden host identifier index input insert
    instance invalid item json key keys length list load local localhost login manager master
    message method model name new none not null number oauth object old optional options param
    parameter params parse pass passphrase password path payload placeholder prefix private process
    production profile project properties property provider public random read redacted refresh
    replace request required reset resource response result root salt sample secret secrets secure
    security self server service session set settings shared signature signing something storage
    store string super system temp test text the this token true type undefined update url user
    username utils valid validate value variable vault verify with your 0123456789 1234567890
    abcdefghijklmnopqrstuvwxyz qwertyuiop
""".split()

_SENSITIVE_NAME_PATTERN = (
    "pass|pwd|secret|token|key|credential|auth|bearer|signature|salt|cookie|session"
)
_CANDIDATE_PATTERN = rf"""(?aix)
    (?:{_SENSITIVE_NAME_PATTERN}) [\w-]{{0,32}} ["'\]]{{0,2}}            # a sensitive name,
    (?: [ \t]{{0,16}} (?::=|=>|[:=(,]) | [ ]is[ ] | [ ] )   # what ties it to its value,
    [ \t]{{0,16}} ["'`]? (?:(?:bearer|basic|token)[ ])?
    ( [\w!\#$%&*+/=?@^~.-]{{11,}} [\w!\#$%&*+/=?@^~-] )      # and the value, less a full stop
    | :// [^\s:/@]{{1,64}} : ( [\w!$%&*+=^~.-]{{8,}} ) @     # or the password in an address
"""
_CONTEXT_CHARS = 512
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None = None


def scan_secrets(
    documents: DataFrame,
    min_novelty: float = 0.85,
    identifiers: Sequence[str] = IDENTIFIERS,
) -> DataFrame:
    """Add ``secrets``: the kind, start, end and novelty of each finding, ordered by start, then kind.

    The leftmost non-overlapping matches of each of ``SECRET_PATTERNS`` are always reported in full,
    with a null novelty. A value in a sensitive context is reported as ``novel`` if it adds at least
    ``min_novelty`` compressed bytes per byte. Offsets are in code points, and ``end`` is exclusive.

    Each row is scanned independently and in full, so duplicate rows get the same results. A null or
    empty text has no findings. No other column is read, and nothing is shuffled.
    """
    case_variants = (
        f"{word}_{word.title()}{word.upper()}_{word}-" for word in identifiers
    )
    scan = partial(
        _scan, dictionary="".join(case_variants).encode(), min_novelty=min_novelty
    )
    return with_fields(
        documents, F.struct(map_texts(scan, _SPANS_SCHEMA).alias("secrets"))
    )


def mask_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each run of overlapping findings in ``text`` with ``mask``. A null text stays null."""

    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def mask_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    masked_text = map_texts(mask_batch, "string", "secrets")
    return scanned_df.withColumn("text", F.when(F.isnotnull("text"), masked_text))


def novelty(value: str, context: str, dictionary: bytes) -> float:
    """Return compressed size over raw size for ``value``, priming on ``dictionary`` and ``context``."""
    # Remove the value from the context so that a repeated secret cannot compress against itself.
    dict_content = dictionary + context.replace(value, " ").encode()
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
            search_log=4,
            hash_log=14,
            chain_log=14,
        ),
    )

    def get_compressed_size(chunk: bytes) -> int:
        # Pad the input so that even an empty chunk incurs the header overhead of a compressed block.
        return len(compressor.compress(b"\0" * 32 + chunk + b"\1" * 32))

    # Chunks this short skip entropy coding of literals, so a small alphabet such as hex saves nothing.
    data = value.encode()
    overhead = get_compressed_size(b"")
    chunks = (data[start : start + 56] for start in range(0, len(data), 56))
    return sum(get_compressed_size(chunk) - overhead for chunk in chunks) / len(data)


def _scan(texts: pa.Array, dictionary: bytes, min_novelty: float) -> pa.Array:
    findings = [[] for _ in range(len(texts))]
    for rule in SECRET_PATTERNS:
        for row, text in _iter_matching_texts(texts, rule.pattern):
            matches = re.finditer(rule.pattern, text, re.ASCII)
            valid_matches = (
                m for m in matches if len(m[rule.group]) >= rule.min_length
            )
            findings[row] += (Span(rule.kind, *match.span()) for match in valid_matches)
    for row, text in _iter_matching_texts(
        texts, f"(?i){_SENSITIVE_NAME_PATTERN}|://[^ /]*@"
    ):
        findings[row] += (
            s for s in _find_candidates(text, dictionary) if s.novelty >= min_novelty
        )
    fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
    sorted_findings = [sorted(spans, key=lambda span: span.start) for spans in findings]
    return pa.array(sorted_findings, pa.list_(pa.struct(fields)))


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Prefilter to matching (index, text) pairs with Arrow, which is much faster than ``re``."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _find_candidates(text: str, dictionary: bytes) -> Iterator[Span]:
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        is_prose = value.replace("-", "").isalpha() and value[1:].islower()
        if not is_prose:
            context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
            yield Span(NOVEL, start, end, novelty(value, context, dictionary))
