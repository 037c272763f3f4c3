"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams (n = 1 to 3). Each language's
sample is clustered with spherical k-means, so that different scripts and registers get their own centroids. A text is
assigned the language of the centroid with the highest cosine similarity, and flagged as rejected if too far from it.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import offsets_to_row_indices, row_sums
from tillwatch.llm.frames import ID_ONLY, map_texts, portions
from tillwatch.llm.hashed_text import Alphabet, Tokens, to_code_points
from tillwatch.llm.learning import SampleLimit
from tillwatch.llm.texts import Texts
from tillwatch.session import create_small_dataframe

UNDETERMINED = "und"

N_DIMENSIONS = 1 << 13
NGRAM_ORDERS = (1, 2, 3)

# Every task loads the model, so cap its size at 32 MB times the number of centroids per language.
MAX_LANGUAGES = 1_000

# A language's rejection radius is the margin times this quantile of the cosine distances in its sample.
RADIUS_MARGIN, RADIUS_QUANTILE = 1.1, 0.95

_CENTROID_SCHEMA = pa.schema(
    {"lang": pa.string(), "radius": pa.float64(), "centroid": pa.list_(pa.float32())}
)
_RESULT_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

_MAX_KMEANS_ITERATIONS = 20


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with the language and rejection radius of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray


def fit_language_model(
    docs: DataFrame,
    n_centroids: int = 4,
    sample_limit: SampleLimit = SampleLimit(1_000, 16 << 20),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted in a separate task,
    on a sample capped by ``sample_limit``. Empty input produces a model with no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").where(col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    idf = _inverse_document_frequencies(labelled)

    def cluster(table: pa.Table) -> pa.Table:
        alphabet = Alphabet()
        batches = table.sort_by(
            [("draw", "ascending"), ("text", "ascending")]
        ).to_batches()
        vectors = np.concatenate(
            [
                _tfidf_vectors(_ngram_counts(texts, alphabet), idf)
                for _, texts in portions(batches)
            ]
        )
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return _CENTROID_SCHEMA.empty_table()
        centroids = _spherical_kmeans(vectors, n_centroids)
        lang = table["lang"][0].as_py()
        radius = _leave_one_out_radius(vectors)
        return pa.table(
            [[lang] * len(centroids), [radius] * len(centroids), list(centroids)],
            schema=_CENTROID_SCHEMA,
        )

    strides = [
        (lang, max(n_rows // sample_limit.max_rows // 2, 1))
        for lang, n_rows in lang_counts
    ]
    strides = create_small_dataframe(
        docs.sparkSession, strides, {"lang": "string", "stride": "bigint"}
    )
    hashed = labelled.withColumn("draw", xxhash64("doc_id")).join(
        broadcast(strides), "lang"
    )
    sample = sample_limit.apply(hashed.where(col("draw") % col("stride") == 0), "lang")
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(cluster, from_arrow_schema(_CENTROID_SCHEMA))
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_DIMENSIONS)
    )
    return LanguageModel(
        idf,
        centroids,
        np.array(fitted["lang"].to_pylist(), object),
        fitted["radius"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns the ``keep`` columns, ``lang_pred`` (the nearest language), ``score`` (cosine similarity from 0 to 1) and
    ``rejected``. A rejected text is outside that language's radius, so it is probably in an unknown language, or too
    short or unusual to classify.

    A text is rejected as ``und`` with score 0 if it is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first. Rows are processed independently, so duplicate rows and null ids pass through.
    Empty input produces empty output.
    """
    alphabet = Alphabet()

    def predict(texts: Texts) -> list[np.ndarray]:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(model.languages):
            vectors = _tfidf_vectors(_ngram_counts(texts, alphabet), model.idf)
            has_letter = vectors.any(axis=1)
            similarities = np.einsum("td,cd->tc", vectors, model.centroids)[has_letter]
            nearest = similarities.argmax(axis=1)
            language[has_letter], score[has_letter] = model.languages[
                nearest
            ], similarities.max(axis=1).clip(0, 1)
            rejected[has_letter] = 1 - score[has_letter] > model.radii[nearest]
        return [language, score, rejected]

    return map_texts(docs, predict, _RESULT_SCHEMA, keep)


def _ngram_counts(texts: Texts, alphabet: Alphabet) -> np.ndarray:
    """Count hashed character n-grams, returning one row per text.

    Letters are lowercased and runs of non-letters collapse to one space. A text with no letters gets all zeros.
    """
    code_points = to_code_points([f" {text.lower()} " for text in texts.decoded()])
    is_letter = alphabet.is_letter(code_points.symbols)
    normalised = Tokens(
        np.where(is_letter, code_points.symbols, ord(" ")), code_points.offsets
    )
    normalised = normalised.only(is_letter | ~normalised.is_echo())
    ngrams = [normalised.ngrams(order) for order in NGRAM_ORDERS]
    indices = [
        offsets_to_row_indices(grams.offsets) * N_DIMENSIONS
        + grams.buckets(N_DIMENSIONS, 0)
        for grams in ngrams
    ]
    counts = np.bincount(
        np.concatenate(indices), minlength=len(texts) * N_DIMENSIONS
    ).reshape(-1, N_DIMENSIONS)
    counts[row_sums(is_letter, code_points.offsets) == 0] = 0
    return counts


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalise(np.sqrt(counts.astype(np.float32)) * idf)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("td,td->t", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition counts. An extra dimension holds the document count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        doc_counts = np.zeros(N_DIMENSIONS + 1, np.int64)
        for _, texts in portions(batches):
            present = _ngram_counts(texts, alphabet) > 0
            doc_counts += np.append(present.sum(axis=0), present.any(axis=1).sum())
        yield pa.record_batch(
            {
                "dimension": np.flatnonzero(doc_counts),
                "n_texts": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "dimension bigint, n_texts bigint"
    )
    doc_counts = np.zeros(N_DIMENSIONS + 1)
    for dimension, total in (
        partial_counts.groupBy("dimension").sum("n_texts").collect()
    ):
        doc_counts[dimension] = total
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the unit sphere, dropping empty clusters.

    The first vectors are the initial centroids, so the input should be in random order.
    """
    centroids = vectors[:n_centroids]
    assignments = None
    for _ in range(_MAX_KMEANS_ITERATIONS):
        assignments, previous = (vectors @ centroids.T).argmax(axis=1), assignments
        if np.array_equal(assignments, previous):
            break
        centroids = _l2_normalise(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
    return centroids


def _leave_one_out_radius(vectors: np.ndarray) -> float:
    """Estimate the rejection radius from each vector's cosine distance to the mean of the others.

    Including a vector in its own centroid would underestimate the distance.
    """
    total = vectors.sum(axis=0, dtype=np.float64)
    dot_products = np.einsum("td,d->t", vectors, total)
    similarities = (dot_products - 1) / np.sqrt(
        np.maximum(total @ total - 2 * dot_products + 1, 1)
    )
    return RADIUS_MARGIN * float(np.quantile(1 - similarities, RADIUS_QUANTILE))
