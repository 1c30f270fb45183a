r"""Secrets in texts: fixed patterns, and strings that compress badly where a secret is likely.

The patterns find assignments to names like ``password``, access key ids and long
hexadecimal strings. Other secrets have no shape of their own, but they are random.
A candidate that follows a word like ``key`` or ``credential`` is compressed together
with the text around it, by zstandard primed with a dictionary of common identifiers,
and the bytes it adds are its novelty: a word or a path repeats what is known, a
random string costs nearly all of its entropy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.sources.tables import table_path

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make the string after them sensitive.
_CONTEXT_WORDS = (
    "auth", "bearer", "certificate", "credential", "key", "login", "passphrase", "passwd", "password", "private",
    "secret", "session", "signature", "token",
)
_CONTEXT = re.compile("|".join(_CONTEXT_WORDS), re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Code points after a sensitive word in which a candidate may start.
_REACH = 48
#: Code points on either side of a candidate that count as known.
_AROUND = 400
#: Bytes that a candidate must add for each of its characters. Random letters and digits add 0.75 and more.
LEAST_NOVELTY = 0.72

# Common identifiers and values of code and configuration, which say nothing new.
_IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access_token refresh_token client_secret client_id "
    "private_key public_key secret_key session_id authorization authentication credentials certificate signature "
    "password username localhost configuration environment production development application/json undefined function "
    "return import export default string integer boolean required optional example placeholder changeme https://www. "
    "/usr/local/share/ /home/user/ /etc/ssl/certs/ BEGIN PRIVATE KEY END PRIVATE KEY org.apache com.example "
)


class NoveltyMeter:
    """Marginal compressed size of strings, given the identifiers and the text around."""

    def __init__(self) -> None:
        known = zstandard.ZstdCompressionDict(_IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def per_character(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to what surrounds it, for each of its characters."""
        before, after = text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
        without, whole = (before + after).encode(), (before + after + text[start:end]).encode()
        return (len(self._compressor.compress(whole)) - len(self._compressor.compress(without))) / (end - start)


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def find_secrets(text: str | None, meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every secret, sorted; positions in code points, the end exclusive.

    Pattern spans of different kinds may overlap. A novel span never overlaps a pattern span.
    Null, empty and harmless texts have none. The work grows with the length of the text.
    """
    text = text or ""
    spans = _base_spans(text)
    starts = [start for start, _, _ in spans]
    # Up to each span, the furthest end so far.
    ends = list(accumulate((end for _, _, end in spans), max))
    novel = []
    taken = 0
    candidate = _CANDIDATE.search(text)
    for context in _CONTEXT.finditer(text):
        stop = context.end() + _REACH
        at = max(context.end(), taken)
        while candidate and at <= stop:
            if candidate.start() < at:
                candidate = _CANDIDATE.search(text, at)
                continue
            if candidate.start() > stop:
                break
            start, at = candidate.span()
            taken = at
            before = bisect_left(starts, at)
            overlaps = before and ends[before - 1] > start
            if not overlaps and meter.per_character(text, start, at) >= LEAST_NOVELTY:
                novel.append((start, KINDS.index("novel"), at))
    return sorted(spans + novel)


def secrets_in(text: Column) -> Column:
    """An array of ``kind, start, end`` for every whole text; empty for null and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(texts: pa.Array) -> pa.Array:
        meter = NoveltyMeter()
        found = [find_secrets(t, meter) for t in texts.to_pylist()]
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans] for spans in found], kind)

    return F.arrow_udf(run, "array<struct<kind:string,start:long,end:long>>")(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of spans of each pattern, a digest of the pattern spans, and all spans, for every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = docs.select("doc_id", secrets_in(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_joined(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
