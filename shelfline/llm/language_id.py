"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams of the full text. Each family has a
one-vs-rest classifier, and each pair of languages in a family has a one-vs-one classifier, which can focus on the
features that separate the two. Each classifier is fitted in its own task on a bounded sample. Inference needs no shuffle.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, when, xxhash64

from shelfline.llm import tasks
from shelfline.llm.arrays import SparseRows, is_run_start, lengths_to_row_indices
from shelfline.llm.documents import with_struct_fields
from shelfline.llm.model_files import read_model, write_model
from shelfline.llm.texts import Texts
from shelfline.scaling.ordering import top_n_per_key
from shelfline.scaling.workspace import materialize, staging_folder

UNDETERMINED = "und"
# ISO 639-1 codes by family. Any other language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
# More languages would need 2 GB of weights. That raises an error, and suggests `lang` doesn't hold language codes.
MAX_LANGUAGES = 8000

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_EXAMPLE_SCHEMA = (
    "lang string, place int, vector array<struct<column: int, value: float>>"
)
_LETTERS_ONLY_TABLE = bytes(
    byte if chr(byte).isalpha() or byte >= 0x80 else ord(" ") for byte in range(256)
)
_SVM_PENALTY = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Scaled so that a text exactly on a classifier's margin gets a confidence of 0.95.
_CONFIDENCE_SCALE = 3.0

# The two groups of languages that one classifier separates; the first is the positive class.
BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """The trained languages grouped by family, and the SVM weights for each binary problem, with the bias last."""

    families: Sequence[tuple[str, ...]]
    machines: Mapping[BinaryProblem, np.ndarray]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the identifier as a single file."""
        settings = {"families": self.families, "contests": list(self.machines)}
        write_model(
            spark,
            path,
            settings,
            weights=np.array(list(self.machines.values()), np.float32),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a saved identifier. Its predictions are identical to the original's."""
        settings, arrays = read_model(spark, path)
        problems = [
            (tuple(positive), tuple(negative))
            for positive, negative in settings["contests"]
        ]
        return cls(
            list(map(tuple, settings["families"])),
            dict(zip(problems, arrays["weights"], strict=True)),
        )


def train_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = 1000,
) -> LanguageIdentifier:
    """Train on `text` and `lang` only. Rows with a null `lang` or no letters are ignored, and duplicates count once.

    Every language is included. The sample is bounded: each class of a classifier gets up to `max_examples` full texts,
    sampled by text hash and split evenly among its languages, with at least one per language. A classifier takes
    256 kB, and there is one per family and one per language pair within a family.
    """
    spark = docs.sparkSession
    text = make_valid_utf8("text").alias("text")
    text_hash = xxhash64("text").alias("draw")
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", text, text_hash
    )
    with staging_folder(spark) as staging:
        text_hashes = materialize(labelled.select("lang", "draw").distinct(), staging)
        counts = materialize(text_hashes.groupBy("lang").count(), staging)
        if len(languages := counts.take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
            raise ValueError(
                f"the machines for over {MAX_LANGUAGES} languages cannot be sent to a task"
            )
        family_groups = _group_by_family(
            sorted(row.lang for row in languages), families
        )
        problems = [
            *_build_family_problems(family_groups),
            *(
                pair
                for family in family_groups
                for pair in _build_pairwise_problems(family)
            ),
        ]
        if not problems:
            return LanguageIdentifier(family_groups, {})

        sampled_hashes = broadcast(
            _sample_per_language(text_hashes, counts, max_examples)
        )
        sample = labelled.join(sampled_hashes, ["lang", "draw"]).dropDuplicates(
            ["lang", "draw"]
        )
        vectors = tasks.map_texts(sample, _vectorize_sample, _EXAMPLE_SCHEMA)
        examples = vectors.join(
            broadcast(_assign_problem_labels(spark, problems, max_examples)), "lang"
        ).filter("place <= quota")
        fitted = (
            examples.groupBy("contest")
            .applyInArrow(_fit, "contest int, weights binary")
            .collect()
        )
    classifiers = {
        problems[problem_id]: np.frombuffer(weights, np.float32)
        for problem_id, weights in fitted
    }
    return LanguageIdentifier(family_groups, classifiers)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1 that increases with the margins of both stages.

    A prediction depends only on the row's full text. Ties are broken by language code. The result is `und` with score 0
    if the text is null or has no letters, or if the identifier was trained on no languages.
    """
    undetermined = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
    if not identifier.families:
        return docs.withColumns(undetermined)
    predict = functools.partial(_predict, identifier=identifier)
    predicted = with_struct_fields(
        docs,
        _make_text_udf(docs.sparkSession, predict, "lang_pred string, score double"),
    )
    results = {
        name: when(_has_letter(), col(name)).otherwise(value)
        for name, value in undetermined.items()
    }
    return predicted.withColumns(results)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(
    text_hashes: DataFrame, counts: DataFrame, sample_size: int
) -> DataFrame:
    """Return each language's `sample_size` lowest hashes. Hashes are uniform, so only about twice that many are ranked."""
    quantile = col("draw") / 2.0**64 + 0.5
    candidates = text_hashes.join(broadcast(counts), "lang").filter(
        quantile * col("count") <= 2 * sample_size + 50
    )
    return top_n_per_key(candidates.drop("count"), ["lang"], ["draw"], sample_size)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_by_lang = {
        language: members for members in families.values() for language in members
    }
    return sorted(
        {
            tuple(
                other
                for other in languages
                if other in family_by_lang.get(lang, [lang])
            )
            for lang in languages
        }
    )


def _build_family_problems(families: Sequence[tuple[str, ...]]) -> list[BinaryProblem]:
    problems = [
        (
            family,
            tuple(
                language for other in families if other != family for language in other
            ),
        )
        for family in families
    ]
    return problems if len(families) > 1 else []


def _build_pairwise_problems(family: tuple[str, ...]) -> list[BinaryProblem]:
    return [((first,), (second,)) for first, second in combinations(family, 2)]


def _assign_problem_labels(
    spark: SparkSession, problems: Sequence[BinaryProblem], max_examples: int
) -> DataFrame:
    """Return each language's class label (+1 or -1) and example quota for each binary problem."""
    assignments = [
        (language, problem_id, label, max(max_examples // len(class_languages), 1))
        for problem_id, problem in enumerate(problems)
        for label, class_languages in zip((1, -1), problem)
        for language in class_languages
    ]
    return spark.createDataFrame(
        assignments, "lang string, contest int, sign int, quota int"
    )


def _make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], tasks.Columns], schema: str
) -> Column:
    """Apply `compute` to `text` in chunks. Row and feature indices share 32 bits, so a minimum row size caps the rows."""
    min_row_bytes = (tasks.CHUNK_BYTES >> (32 - _FEATURE_BITS)) + 1
    udf = tasks.make_chunked_udf(
        spark,
        compute,
        schema,
        sizes=lambda texts: tasks.byte_lengths(texts) + min_row_bytes,
    )
    return udf(make_valid_utf8("text"))


def _build_ngram_vectors(column: pa.Array) -> SparseRows:
    """Return unit-length vectors of the square-root frequencies of each text's lower-cased byte 2-, 3- and 4-grams."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(column.cast(pa.string()).fill_null("")), "", " "
    )
    texts = Texts.of(padded).translated(_LETTERS_ONLY_TABLE)
    rows = (
        lengths_to_row_indices(np.diff(texts.offsets)).astype(np.uint32)
        << _FEATURE_BITS
    )
    ngrams = texts.data.astype(np.uint32)
    flat_indices = []
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | texts.data[shift:]
        features = (ngrams * 0x9E3779B1) >> (32 - _FEATURE_BITS)
        flat_indices.append((rows[shift:] | features)[rows[shift:] == rows[:-shift]])
    flat_indices = np.sort(np.concatenate(flat_indices))
    starts = np.flatnonzero(is_run_start(flat_indices))
    flat_indices, counts = flat_indices[starts].astype(np.int64), np.diff(
        starts, append=len(flat_indices)
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << _FEATURE_BITS)
    count_vectors = SparseRows(
        offsets, flat_indices & ((1 << _FEATURE_BITS) - 1), counts
    )
    return count_vectors.with_unit_length(np.sqrt(counts, dtype=np.float32))


def _vectorize_sample(sample: pa.RecordBatch) -> tasks.Columns:
    return {
        "lang": sample["lang"],
        "place": sample["place"],
        "vector": _build_ngram_vectors(sample["text"]).to_arrow(),
    }


def _fit(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("lang", "ascending"), ("place", "ascending")]
    ).to_numpy()
    vectors = [
        [field.to_numpy() for field in examples["vector"][row].values.flatten()]
        for row in order
    ]
    labels = examples["sign"].to_numpy()[order]
    weights = np.zeros((1 << _FEATURE_BITS) + 1)
    multipliers = np.zeros(len(labels))
    regularization = 1 / (2 * _SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            columns, values = vectors[row]
            gradient = (
                labels[row] * (weights[columns] @ values + weights[-1])
                - 1
                + regularization * multipliers[row]
            )
            # Including the bias feature, every vector has a squared norm of 2.
            step = max(-gradient / (2 + regularization), -multipliers[row])
            if step:
                multipliers[row] += step
                weights[columns] += step * labels[row] * values
                weights[-1] += step * labels[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {
            "contest": examples["contest"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def _predict(texts: pa.Array, identifier: LanguageIdentifier) -> tasks.Columns:
    vectors = _build_ngram_vectors(texts)
    family_ids, scores = _predict_family(vectors, identifier)
    languages = np.empty(len(texts), object)
    for family_id in np.unique(family_ids):
        rows = np.flatnonzero(family_ids == family_id)
        family = identifier.families[family_id]
        language_indices, confidence = _predict_within_family(
            vectors.take(rows), family, identifier
        )
        languages[rows] = np.take(family, language_indices)
        scores[rows] *= confidence
    return {"lang_pred": pa.array(languages, pa.string()), "score": scores}


def _predict_family(
    vectors: SparseRows, identifier: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    problems = _build_family_problems(identifier.families)
    if not problems:
        return np.zeros(len(vectors), np.int64), np.ones(len(vectors))
    margins = np.column_stack(
        [
            _compute_margins(vectors, identifier.machines[problem])
            for problem in problems
        ]
    )
    second_best, best = np.sort(margins, axis=1)[:, -2:].T
    return margins.argmax(axis=1), _margin_to_confidence((best - second_best) / 2)


def _predict_within_family(
    vectors: SparseRows, family: tuple[str, ...], identifier: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    """Predict the language by one-vs-one voting, breaking ties by the highest minimum margin."""
    margins = np.full((len(vectors), len(family), len(family)), np.inf)
    for (first, second), problem in zip(
        combinations(range(len(family)), 2), _build_pairwise_problems(family)
    ):
        margins[:, first, second] = _compute_margins(
            vectors, identifier.machines[problem]
        )
        margins[:, second, first] = -margins[:, first, second]
    confidence = _margin_to_confidence(margins.min(axis=2))
    predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
    return predictions, confidence[np.arange(len(vectors)), predictions]


def _compute_margins(vectors: SparseRows, weights: np.ndarray) -> np.ndarray:
    return vectors.dot(weights) + weights[-1]


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_CONFIDENCE_SCALE * margins / 2)) / 2
