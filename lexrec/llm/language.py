"""Language identification of whole texts from hashed subwords.

The model is the classic averaged-embedding classifier: a text is the mean of the
embeddings of its character n-grams, followed by a linear softmax. It is fitted
in numpy on a bounded sample of labelled rows. After training, embeddings and
softmax collapse into one small table of scores per hashed subword, which is what
tasks use.

Scores are calibrated on rows kept out of the training. The softmax only tells the
known languages apart, and may be sure of one for a text in none of them. Whether a
text is rejected therefore depends on its familiarity: how likely its subwords are in
the predicted language. The limit lies between the language's own texts and those of
the others, which stand for languages that are not known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.sources.tables import table_path

UNDETERMINED = "und"
_BUCKETS = 1 << 14
_SUBWORDS = (2, 3, 4)
_DIM = 16
_WORD = re.compile(r"[^\W\d_]+")
_SPACE = np.uint32(32)
#: Characters that are hashed at a time.
_PIECE = 1 << 20
#: Subwords of usual familiarity that count along with a text's own, so that a rare name alone is not rejected.
_BENEFIT = 10


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed subword occurs in the whole text; None if it has no letter.

    Subwords are runs of 2 to 4 letters inside a lower-cased word, its ends marked by a space.
    """
    found = _WORD.findall((text or "").lower())
    if not all(map(str.isalpha, found)):
        # Numerals like superscripts count as word characters, but are no letters.
        found = "".join(c if c.isalpha() else " " for w in found for c in (*w, " ")).split()
    if not found:
        return None
    words = " ".join(found)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(codes), _PIECE):
        piece = codes[start : start + _PIECE + _SUBWORDS[-1] - 1]
        inner = piece != _SPACE
        whole = inner
        for size in range(1, _SUBWORDS[-1] + 1):
            last = min(_PIECE, len(piece) - size + 1)
            if last <= 0:
                break
            if size == 1:
                hashed = piece[:last] * np.uint32(0x9E3779B1)
                continue
            hashed = (hashed[:last] ^ piece[size - 1 : size - 1 + last]) * np.uint32(0x01000193)
            hashed ^= hashed >> np.uint32(15)
            if size > 2:
                # A space may stand at either end of a subword, not inside it.
                whole = whole[:last] & inner[size - 2 : size - 2 + last] if size > 3 else inner[1 : 1 + last]
            kept = hashed[whole] if size > 2 else hashed
            counts += np.bincount(kept & np.uint32(_BUCKETS - 1), minlength=_BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each hashed subword for each language, and the calibration.

    ``familiarity`` holds the log probability of each subword in each language,
    ``usual`` and ``limits`` the median of a language's own texts and the value below
    which a text is rejected.
    """

    languages: list[str]
    scores: np.ndarray
    familiarity: np.ndarray
    temperature: float = 1.0
    usual: np.ndarray | None = None
    limits: np.ndarray | None = None

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        logits = means / self.temperature
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def is_strange(self, counts: np.ndarray, language: int) -> bool:
        """Whether a text with these subwords is unlike the texts of the language."""
        if self.limits is None:
            return False
        logs = counts @ self.familiarity[:, language] + _BENEFIT * self.usual[language]
        return bool(logs / (counts.sum() + _BENEFIT) < self.limits[language])


class PackedCounts:
    """Rows of subword counts, of which only those asked for are spread over all buckets."""

    def __init__(self, rows: list[tuple[bytes, bytes]]):
        self.rows = rows

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(wanted), _BUCKETS), np.uint16)
        for found, row in zip(counts, wanted):
            buckets, times = self.rows[row]
            found[np.frombuffer(buckets, np.uint16)] = np.frombuffer(times, np.uint16)
        return counts


def train(counts: np.ndarray | PackedCounts, labels: np.ndarray, languages: list[str], epochs: int = 12) -> LanguageModel:
    """Stochastic gradient descent on rows of subword counts; a fifth of the rows calibrates."""
    random = np.random.default_rng(11)
    order = random.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    embeddings = random.uniform(-1 / _DIM, 1 / _DIM, (_BUCKETS, _DIM)).astype(np.float32)
    weights = np.zeros((_DIM, len(languages)), np.float32)

    def means(rows: np.ndarray) -> np.ndarray:
        part = counts[rows].astype(np.float32)
        return part / part.sum(axis=1, keepdims=True)

    steps, step = epochs * -(-len(used) // 16), 0
    for _ in range(epochs):
        random.shuffle(used)
        for start in range(0, len(used), 16):
            rows = used[start : start + 16]
            inputs = means(rows)
            hidden = inputs @ embeddings
            logits = hidden @ weights
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            rate = 2.0 * (1 - step / steps)
            touched = np.flatnonzero(inputs.any(axis=0))
            embeddings[touched] -= rate * (inputs[:, touched].T @ (error @ weights.T))
            weights -= rate * hidden.T @ error / len(rows)
            step += 1
    totals = np.full((_BUCKETS, len(languages)), 0.5)
    for row in used:
        totals[:, labels[row]] += counts[[row]][0]
    embeddings[(totals == 0.5).all(axis=1)] = 0
    model = LanguageModel(languages, embeddings @ weights, np.log(totals / totals.sum(axis=0)).astype(np.float32))
    if not len(held):
        return model
    known = [(m @ model.scores, m @ model.familiarity) for row in held for m in means(np.array([row]))]
    return _calibrated(model, *map(np.stack, zip(*known)), labels[held])


def _calibrated(model: LanguageModel, means: np.ndarray, familiar: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """The temperature of the least log loss, and the limits of familiarity.

    The right answer counts as sure to (n + 1) / (n + 2) only: n rows can show no more than that.
    A limit lies halfway between the least familiar hundredth of a language's texts and the
    median of the others' texts, or even odds of all subwords where there is no other language.
    A language without a text here rejects nothing.
    """
    sure = (len(labels) + 1) / (len(labels) + 2)

    def loss(temperature: float) -> float:
        odds = replace(model, temperature=temperature).probabilities(means)
        right = odds[np.arange(len(labels)), labels]
        return -(sure * np.log(right + 1e-12) + (1 - sure) * np.log(1 - right + 1e-12)).mean()

    usual, limits = np.zeros(len(model.languages)), np.full(len(model.languages), -np.inf)
    for k in range(len(model.languages)):
        own, others = familiar[labels == k, k], familiar[labels != k, k]
        if len(own):
            usual[k] = np.median(own)
            limits[k] = (np.quantile(own, 0.01) + (np.median(others) if len(others) else -np.log(_BUCKETS))) / 2
    return replace(model, temperature=float(min(np.geomspace(0.02, 20, 60), key=loss)), usual=usual, limits=limits)


def fit(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000
) -> LanguageModel:
    """Fit on about ``max_rows`` rows, as many of each language where there are enough.

    The sample follows from the ids, so that the same table gives the same model.
    Rows without a language, an id or a letter are not used. Without any usable row the
    model knows no language and every text is undetermined.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros((_BUCKETS, 0)))
    quota = max(1, max_rows // len(sizes))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, quota / n))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < F.element_at(share, F.col(lang_col)) * (1 << 20)
    sparse = F.arrow_udf(_sparse, "struct<buckets:binary,times:binary>")
    rows = labelled.where(drawn).select(lang_col, sparse(text_col).alias("counts")).limit(2 * max_rows).collect()
    rows = [r for r in rows if r.counts.buckets]
    languages = sorted({r[0] for r in rows})
    counts = PackedCounts([(bytes(r.counts.buckets), bytes(r.counts.times)) for r in rows])
    return train(counts, np.array([languages.index(r[0]) for r in rows]), languages)


def _sparse(texts: pa.Array) -> pa.Array:
    """The occurring subwords of each text and their counts, packed as 16-bit numbers."""
    buckets, times = [], []
    for text in texts.to_pylist():
        counts = subword_counts(text)
        at = np.flatnonzero(counts) if counts is not None else np.empty(0, np.int64)
        buckets.append(at.astype(np.uint16).tobytes())
        # Only shares matter, so the counts of a very long text are scaled down together.
        times.append(np.ceil(counts[at] * min(1.0, 65_535 / counts.max())).astype(np.uint16).tobytes() if len(at) else b"")
    return pa.StructArray.from_arrays([pa.array(buckets, pa.binary()), pa.array(times, pa.binary())], ["buckets", "times"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score, rejected`` of each whole text.

    ``lang_pred`` is the likeliest known language and ``score`` its calibrated
    probability; ``rejected`` tells that the text is not like those of that language.
    A null text or one without letters is ``und``, with score 0, and rejected. Equal
    texts get equal results.
    """

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for text in texts.to_pylist():
            counts = subword_counts(text) if model.languages else None
            if counts is None or not (total := counts.sum()):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                rejected.append(True)
                continue
            odds = model.probabilities(counts @ model.scores / total)
            best = int(odds.argmax())
            langs.append(model.languages[best])
            scores.append(float(odds[best]))
            rejected.append(model.is_strange(counts, best))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang_pred", "score", "rejected"],
        )

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double,rejected:boolean>")(text)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
