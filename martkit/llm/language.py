"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.batches import sliced_udf, sum_over_slices, sanitize_text
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.texts import normalize_text
from martkit.sources.scratch import release_materialized

UNDETERMINED = "und"

MAX_LANGUAGES = 1000

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalised centroids over hashed byte 2-grams and 3-grams of a text's lowercased letters.

    Column ``i`` of ``centroids`` belongs to ``languages[i]``. A text is classified as undetermined
    if its cosine distance to the nearest centroid exceeds that centroid's radius.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        texts_per_language: int = 1000,
        rejection_rate: float = 0.01,
    ) -> Self:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies are computed over all such rows. Centroids are fitted by spherical
        k-means on a hash-based sample of up to ``texts_per_language`` distinct texts. A language's
        radius is the distance exceeded by a fraction ``rejection_rate`` of its sample.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        labelled = labelled.where(
            F.col("lang").isNotNull() & _has_letter(F.col("text"))
        )
        *doc_freqs, num_docs = sum_over_slices(
            labelled, "text", _count_document_frequencies, (_NUM_FEATURES + 1,)
        )
        idf = (1 + np.log((1 + num_docs) / (1 + np.array(doc_freqs)))).astype(
            np.float32
        )

        keyed = labelled.withColumn(
            "key", F.shiftrightunsigned(F.xxhash64("lang", "text"), 1)
        )
        sample_keys = _smallest_keys_per_language(keyed, texts_per_language)
        vectorize_udf = sliced_udf(
            partial(_compute_packed_vectors, idf), "features binary, weights binary"
        )
        sample = keyed.join(F.broadcast(sample_keys.select("key")), "key", "left_semi")
        sample = sample.select("lang", "key", vectorize_udf("text").alias("vector"))
        sample = sample.select("lang", "key", "vector.*").distinct()

        def fit_group(group: pa.Table) -> pa.Table:
            return _fit_centroids(
                group.sort_by("key"), centroids_per_language, rejection_rate
            )

        schema = "lang string, number long, centroid binary, radius double"
        fitted = sample.groupBy("lang").applyInArrow(fit_group, schema).toArrow()
        fitted = fitted.sort_by([("lang", "ascending"), ("number", "ascending")])
        release_materialized(sample_keys)
        centroids = np.frombuffer(b"".join(fitted["centroid"].to_pylist()), np.float32)
        centroids = centroids.reshape(-1, _NUM_FEATURES).T.copy()
        return cls(
            idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted ``lang``, the ``nearest`` language and its ``cosine``.

        ``lang`` is the nearest language, or ``und`` if the text is outside its radius. If the text
        is null or has no letters, or the model is empty, both are ``und`` and the cosine is 0.
        Ties are broken by language name in ascending order.
        """
        text = sanitize_text(text)
        predict = partial(
            _predict_nearest_language,
            self.idf,
            self.centroids,
            self.languages,
            self.radii,
        )
        predict_udf = sliced_udf(predict, "lang string, nearest string, cosine double")
        return predict_udf(F.when(_has_letter(text), text))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _smallest_keys_per_language(keyed: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` smallest distinct values of ``key``, a non-negative hash, per language.

    Keys are prefiltered with a histogram, so each window partition ranks only slightly more than
    ``limit`` rows.
    """
    keys = keyed.select("lang", "key").distinct()
    keys = store(keys.withColumn("grade", F.floor(8 * F.log1p("key"))))
    language_window = Window.partitionBy("lang")
    preceding_count = F.sum("count").over(language_window.orderBy("grade")) - F.col(
        "count"
    )
    histogram = (
        keys.groupBy("lang", "grade").count().withColumn("below", preceding_count)
    )
    histogram = store(histogram.where(F.col("below") < limit))
    if histogram.where("below = 0").count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    candidates = keys.join(F.broadcast(histogram), ["lang", "grade"], "left_semi")
    ranked = candidates.withColumn(
        "rank", F.row_number().over(language_window.orderBy("key"))
    )
    smallest_keys = store(ranked.where(F.col("rank") <= limit))
    release_materialized(keys, histogram)
    return smallest_keys


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts, right-padding it with spaces."""
    letters = normalize_text(texts, digits=False)
    is_space = letters.values == 0x20
    is_repeated_space = np.append(False, is_space) & np.append(is_space, False)
    is_repeated_space[letters.offsets] = False
    letters = letters.where(~is_repeated_space[:-1])

    padded = np.insert(letters.values, np.repeat(letters.offsets[1:], 2), 0x20).astype(
        np.uint32
    )
    padded = np.append(padded, np.zeros(2, np.uint32))
    bigrams = padded[:-2] << 8 | padded[1:-1]
    # Fibonacci hashing: multiplying by 2**32 / golden ratio spreads the n-grams over the high bits.
    hashed = np.empty((len(bigrams), 2), np.uint16)
    hashed[:, 0] = bigrams * 0x9E3779B1 >> 32 - _FEATURE_BITS
    hashed[:, 1] = (bigrams << 8 | padded[2:]) * 0x9E3779B1 >> 32 - _FEATURE_BITS
    padding_idx = (letters.offsets[1:] + 2 * np.arange(len(letters)))[
        :, None
    ] + np.arange(2)
    hashed = np.delete(hashed.view(np.uint32), padding_idx.ravel()).view(np.uint16)
    return RaggedArray(hashed.astype(np.int32), 2 * letters.offsets).tally()


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Return each feature's document frequency, followed by the total number of texts."""
    return np.append(
        np.bincount(_extract_features(texts)[0].values, minlength=_NUM_FEATURES),
        len(texts),
    )


def _compute_tfidf_vectors(
    idf: np.ndarray, texts: pa.Array
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's feature indices and L2-normalised TF-IDF weights, using sublinear TF."""
    features, counts = _extract_features(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
    norms = np.sqrt(features.holding(weights**2).sums())
    return features, features.holding(weights / np.repeat(norms, features.lengths()))


def _compute_packed_vectors(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    fields = [array.to_binary() for array in _compute_tfidf_vectors(idf, texts)]
    return pa.StructArray.from_arrays(fields, ["features", "weights"])


def _fit_centroids(
    group: pa.Table, num_clusters: int, rejection_rate: float
) -> pa.Table:
    features = RaggedArray.from_binary(group["features"].combine_chunks(), np.int32)
    weights = RaggedArray.from_binary(group["weights"].combine_chunks(), np.float32)
    vectors = np.zeros((len(group), _NUM_FEATURES), np.float32)
    vectors[features.owners(), features.values] = weights.values
    assignments = np.arange(len(group)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        is_member = np.unique(assignments)[:, None] == assignments
        sums = is_member.astype(np.float32) @ vectors
        norms = np.linalg.norm(sums, axis=1)
        dot_products = vectors @ sums.T
        assignments = (dot_products / norms).argmax(axis=1)
    centroids = sums / norms[:, None]
    # Leave each text out of its own centroid so that its distance is comparable to an unseen text's.
    leave_one_out_norms = np.sqrt(
        np.maximum(norms**2 - is_member.T * (2 * dot_products - 1), 1)
    )
    distances = 1 - ((dot_products - is_member.T) / leave_one_out_norms).max(axis=1)
    radius = np.quantile(distances, 1 - rejection_rate, method="higher")
    return pa.table(
        {
            "lang": [group["lang"][0].as_py()] * len(centroids),
            "number": np.arange(len(centroids)),
            "centroid": [centroid.tobytes() for centroid in centroids],
            "radius": [float(radius) + 1e-5] * len(centroids),
        }
    )


def _predict_nearest_language(
    idf: np.ndarray,
    centroids: np.ndarray,
    languages: list[str],
    radii: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    features, weights = _compute_tfidf_vectors(idf, texts.fill_null(""))
    # The last column represents "undetermined"; argmax selects it only if there are no centroids.
    cosines = np.zeros((len(texts), len(languages) + 1))
    for row in range(len(texts)):
        cosines[row, :-1] = weights[row] @ centroids.take(features[row], axis=0)
    max_cosine = cosines.max(axis=1).clip(0, 1)
    nearest = np.where(texts.is_valid(), cosines.argmax(axis=1), len(languages))
    predicted = np.where(
        1 - max_cosine <= np.append(radii, 0)[nearest], nearest, len(languages)
    )
    labels = pa.array([*languages, UNDETERMINED])
    columns = [labels.take(predicted), labels.take(nearest), pa.array(max_cosine)]
    return pa.StructArray.from_arrays(columns, ["lang", "nearest", "cosine"])
