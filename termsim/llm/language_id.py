"""Identify the language of documents with error-correcting output codes.

Every language gets a codeword of bits, chosen so that codewords differ in many
places. One linear classifier per bit predicts it from the frequencies of
hashed three-byte sequences. A text gets the language whose codeword loses
least against the predicted bits, where a confident wrong bit costs more than a
doubtful one; a few wrong bits therefore do no harm. If the runner-up loses
hardly more, the text is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts, at most
``SAMPLE_ROWS``, shared out evenly among the languages; whole texts are read
for both fitting and prediction.

Defined cases: null texts and texts without a letter get ``und`` and score 0,
as do all texts if no labelled text exists. Equal texts get equal results, and
only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm.texts import WORD_BYTES, text_chunks
from termsim.operators.ranking import top_k_per_group

BUCKETS = 4096
SAMPLE_ROWS = 1000
RIDGE = 1e-3
AMBIGUOUS_MARGIN = 0.02
UNKNOWN = "und"


def gram_frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each hashed three-byte sequence, one line per text.

    ASCII letters are lower-cased and runs of other ASCII characters count as
    one space.
    """
    rows = len(offsets) - 1
    lowered = WORD_BYTES[data]
    kept = lowered > 0
    kept[1:] |= kept[:-1].copy()
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets))[kept]
    b = lowered[kept].astype(np.int64)
    if len(b) < 3:
        return np.zeros((rows, BUCKETS))
    gram = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * 0x9E3779B1 >> 12 & (BUCKETS - 1)
    within = row[:-2] == row[2:]
    counts = np.bincount((row[:-2] * BUCKETS + gram)[within], minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS).astype(np.float64)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def codewords(languages: int) -> np.ndarray:
    """A line of +1 and -1 per language, with every pair of lines far apart.

    Up to five languages use every way to split them in two; more use the best
    of a fixed series of random codes.
    """
    if languages <= 5:
        splits = np.arange(1, max(2 ** (languages - 1), 2))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    length = 8 * int(np.ceil(np.log2(languages)))
    random = np.random.default_rng(7)
    codes = [random.choice([-1.0, 1.0], (languages, length)) for _ in range(50)]
    return min(codes, key=lambda c: (c @ c.T - 2 * length * np.eye(languages)).max())


class LanguageModel:
    """Linear bit classifiers with the codewords they are decoded against."""

    def __init__(self, features: np.ndarray, labels: list[str]):
        self.languages = sorted(set(labels))
        self.codes = codewords(len(self.languages))
        target = self.codes[[self.languages.index(x) for x in labels]]
        scale = 1 / np.sqrt(features.mean(axis=0) + 1e-6)
        scaled = np.hstack([features * scale, np.ones((len(features), 1), features.dtype)])
        # Each language weighs the same, however many texts it has.
        share = np.array([1 / labels.count(x) for x in self.languages])
        weight = np.sqrt(share[[self.languages.index(x) for x in labels]] * len(labels))[:, None]
        scaled *= weight
        gram = (scaled @ scaled.T).astype(np.float64)
        gram[np.diag_indices_from(gram)] += RIDGE * np.trace(gram) / len(gram)
        solved = scaled.T @ np.linalg.solve(gram, target * weight)
        self.weights, self.bias = solved[:-1] * scale[:, None], solved[-1]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language's number, a score from 0 to 1, and whether it is a close call."""
        bits = features @ self.weights + self.bias
        losses = np.exp(-2 * bits[:, None, :] * self.codes[None]).mean(axis=2)
        best = losses.argmin(axis=1)
        likeness = 1 / losses
        score = likeness.max(axis=1) / likeness.sum(axis=1)
        if len(self.languages) == 1:
            return best, score, np.zeros(len(best), bool)
        two = np.sort(losses, axis=1)[:, :2]
        return best, score, (two[:, 1] - two[:, 0]) < AMBIGUOUS_MARGIN * two[:, 1]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1), max_rows=512):
            lines = gram_frequencies(data, offsets).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array([x.tobytes() for x in lines], pa.binary())],
                names=["lang", "grams"],
            )


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel | None:
    """Fit on at most ``sample_rows`` labelled texts; None if there are none."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text")
    )
    languages = rows.select("lang").distinct().count()
    if not languages:
        return None
    each = max(1, sample_rows // languages)
    drawn = top_k_per_group(rows.select("lang", "draw"), ["lang"], [F.col("draw")], each, F.col("draw"))
    last = drawn.groupBy("lang").agg(F.max("draw").alias("last"))  # one row per language
    sample = (
        rows.join(F.broadcast(last), "lang")
        .where("draw <= last")
        .select("lang", "text")
        .mapInArrow(_features, "lang string, grams binary")
        .toArrow()
        .sort_by([("lang", "ascending"), ("grams", "ascending")])
    )
    grams = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in sample["grams"]])
    return LanguageModel(grams, sample["lang"].to_pylist())


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for a text column."""

    @F.arrow_udf("struct<lang_pred string, score double, ambiguous boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        known = np.asarray(texts.is_valid()) & (model is not None)
        lang, score, close = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
        names = [UNKNOWN]
        if model is not None:
            names = [*model.languages, UNKNOWN]
            for start, end, data, offsets in text_chunks(texts, max_rows=512):
                lang[start:end], score[start:end], close[start:end] = model.predict(gram_frequencies(data, offsets))
        lang[~known] = len(names) - 1
        return pa.StructArray.from_arrays(
            [
                pa.array(names, pa.string()).take(pa.array(lang)),
                pa.array(np.where(known, score, 0.0)),
                pa.array(close | ~known),
            ],
            names=["lang_pred", "score", "ambiguous"],
        )

    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return id, ``lang_pred``, ``score`` and ``ambiguous`` for every document."""
    return docs.select(F.col(id_col), language_of(F.col(text_col), model).alias("found")).select(id_col, "found.*")


def held_out(id_col: str) -> Column:
    """True for the third of the documents that no classifier is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of all documents, learning from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return identify_languages(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous"
    )
