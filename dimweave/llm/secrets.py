"""Finding secrets in texts: known formats, and strings that do not compress.

A secret is random, so text that already holds its surroundings and the usual
identifiers says nothing about it. Candidates near a sensitive word are
compressed with zstandard after both; those that still cost many bytes per
character are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.llm.texts import documents, map_texts

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Words after which a random string is likely to be a secret.
SENSITIVE = ("password", "passwd", "secret", "token", "api_key", "apikey", "credential", "bearer", "private", "auth")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.I | re.A)
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_SPACE = re.compile(r"\s*")
#: Characters, line ends included, that may lie between a sensitive word and a secret.
REACH = 40

#: Identifiers and words that often stand where a secret could.
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id private_key public_key api_key session_token "
    "password_hash authorization authentication configuration environment credentials certificate "
    "getenv process.env os.environ undefined placeholder your_secret_here your_api_key changeme example "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)
#: Characters of text on each side that the compressor sees first.
CONTEXT = 200
#: Compressed bytes per character from which a candidate counts as random. Hexadecimal digits carry 0.5.
MIN_NOVELTY = 0.5

_SPANS = pa.schema(
    [
        ("doc_id", pa.int64()),
        (
            "spans",
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)
KINDS = ("assign", "access", "hex", "novel")


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known formats as (start, index in ``KINDS``, end), in code points."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Every run of 16 or more characters soon after a sensitive word, or after another candidate, as (start, end).

    Keys and certificates are broken into lines, so what follows a candidate
    after nothing but white space is one, too.
    """
    words = [m.end() for m in _SENSITIVE.finditer(text)]
    following = -1  # where the text goes on after the last candidate and white space
    for m in _LONG_RUN.finditer(text):
        at = bisect_right(words, m.start())
        if at and m.start() - words[at - 1] <= REACH or m.start() == following:
            following = _SPACE.match(text, m.end()).end()
            yield m.span()


def novelty(compressor, before: str, candidate: str, after: str) -> float:
    """Compressed bytes per character that a candidate adds to its surroundings."""
    around = f"{before} {after} ".encode()
    alone = len(compressor.compress(around))
    return (len(compressor.compress(around + candidate.encode())) - alone) / len(candidate)


def mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """The text with ``mask`` in place of each stretch that spans, sorted by start, cover."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(
    docs: DataFrame,
    min_novelty: float = MIN_NOVELTY,
    mask: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All secrets of every whole text, as ``doc_id`` and ``spans`` in order.

    A span has a kind, a start and an exclusive end in code points. ``assign``,
    ``access`` and ``hex`` are formats; ``novel`` marks incompressible strings
    near a sensitive word that no format covers. A null text has no spans. With
    ``mask``, the column ``masked`` holds the text with its secrets replaced, or
    null if it has none.
    """
    schema = _SPANS if mask is None else _SPANS.append(pa.field("masked", pa.string()))

    def start():
        import zstandard

        primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(
            level=19, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
        )

        def spans(text):
            found = format_spans(text)
            lower = text.lower()
            if any(word in lower for word in SENSITIVE):
                starts, reached = [s for s, _, _ in found], list(accumulate((e for _, _, e in found), max))
                for at, end in candidates(text):
                    before = bisect_left(starts, end)
                    if before and reached[before - 1] > at:
                        continue  # a known format covers some of it
                    if novelty(compressor, text[max(0, at - CONTEXT) : at], text[at:end], text[end : end + CONTEXT]) >= min_novelty:
                        found.append((at, 3, end))
            return sorted(found)

        def function(doc_ids, texts):
            found = [spans(text or "") for text in texts]
            out = {"doc_id": doc_ids, "spans": [[{"kind": KINDS[kind], "start": s, "end": e} for s, kind, e in of] for of in found]}
            if mask is not None:
                out["masked"] = [mask_spans(text, [(s, e) for s, _, e in of], mask) if of else None for text, of in zip(texts, found)]
            return out

        return function

    return map_texts(documents(docs, id_column, text_column), start, schema)
