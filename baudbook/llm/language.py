"""Language identification by word frequencies, backing off to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word is scored by the mean over its longest known n-grams.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baudbook.llm.documents import iter_batch_slices, use_small_batches, sanitise_text
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.scratch import materialize

UNDETERMINED = "und"

# Backoff level for whole words. The other levels are numbered by n-gram length.
_WORD_LEVEL = 0
# Frequency assumed for a word or n-gram that is missing from a language's vocabulary.
_UNSEEN_FREQUENCY = 1e-7
# Longer words are excluded from the word vocabulary, so they are always scored by their n-grams.
_MAX_WORD_LENGTH = 48
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """One lookup table per backoff level, mapping each `feature` to its `languages` and `gains`.

    A gain is the log ratio of the feature's frequency to that of an unseen feature.
    """

    languages: list[str]
    levels: dict[int, pa.Table]


def fit_language_model(
    docs: DataFrame,
    max_features: int = 30_000,
    max_ngram: int = 4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of `text`, ignoring rows with a null `lang`.

    For each language, the model keeps at most `max_features` of the most frequent words, and as
    many n-grams of each length; features tied across the cutoff are all dropped. Raises
    `ValueError` if there are more than `max_languages` labels. Together these limits bound the
    model size regardless of corpus size.
    """
    labelled = ensure_min_parallelism(
        docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    )
    word_counts = materialize(
        labelled.select("lang", F.explode(_extract_words()).alias("feature"))
        .groupBy("lang", "feature")
        .count()
    )
    word_features = word_counts.filter(F.length("feature") <= _MAX_WORD_LENGTH)
    counts = word_features.withColumn("level", F.lit(_WORD_LEVEL)).unionByName(
        materialize(_count_ngrams(word_counts, max_ngram))
    )
    labels = word_counts.select("lang").distinct().take(max_languages + 1)
    languages = sorted(label["lang"] for label in labels)
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} values of lang")

    features = (
        counts.join(
            F.broadcast(_compute_count_cutoffs(counts, max_features)), ["lang", "level"]
        )
        .filter("count >= least_kept")
        .withColumn("gain", F.log(F.col("count") / F.col("total") / _UNSEEN_FREQUENCY))
        .filter("gain > 0")
        .groupBy("level", "feature")
        .agg(F.sort_array(F.collect_list(F.struct("lang", "gain"))).alias("known"))
        .selectExpr(
            "level", "feature", "known.lang AS languages", "known.gain AS gains"
        )
        .toArrow()
    )
    backoff_order = [_WORD_LEVEL, *range(max_ngram, 0, -1)]
    levels = {
        level: features.filter(pc.field("level") == level) for level in backoff_order
    }
    return LanguageModel(languages, levels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` of each full `text` and a `score` from 0 to 1.

    The score is the language's probability for the text's average word, times the fraction of words
    matched at any backoff level. Text that is null or has no letters gets `und` with score 0, as
    does all text if the model has no languages. Ties are broken alphabetically. Returns one row per
    input row, overwriting any existing `lang_pred` and `score` columns.
    """
    predictions = ensure_min_parallelism(docs).select(
        F.struct("*").alias("doc"), _prediction(docs, model).alias("prediction")
    )
    doc = F.col("doc").dropFields("lang_pred", "score")
    return predictions.withColumn("doc", doc).select("doc.*", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, unchanged.

    The default threshold accepts text that mixes two known languages. Text that is null or has no
    letters is always dropped. A model with no languages cannot score text, so keeps all other rows.
    """
    docs_with_letters = ensure_min_parallelism(docs).filter(
        F.col("text").rlike(r"\p{L}")
    )
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.filter(_prediction(docs, model)["score"] >= min_score)


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitise_text()), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0
    )


def _count_ngrams(words: DataFrame, max_ngram: int) -> DataFrame:
    """Count n-grams over each language's distinct words, as they are the fallback for rare words.

    Only the longest n-gram at each position is extracted; shorter ones are counted as its prefixes.
    """
    chars = F.split(F.concat(F.lit(" "), "feature", F.lit(" ")), "")
    longest_ngrams = (
        words.select("lang", chars.alias("letters"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("letters"))))
        .groupBy(
            "lang",
            F.array_join(F.slice("letters", "start", max_ngram), "").alias("ngram"),
        )
        .count()
    )
    return (
        longest_ngrams.withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.length("ngram")))
        )
        .groupBy("lang", "level", F.left("ngram", "level").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .filter("feature != ' '")
    )


def _compute_count_cutoffs(counts: DataFrame, max_features: int) -> DataFrame:
    """Return the `total` count and minimum retained count (`least_kept`) per language and level.

    The cutoff comes from a histogram of the counts, so no task has to rank a whole vocabulary.
    """
    count_desc_window = Window.partitionBy("lang", "level").orderBy(F.desc("count"))
    return (
        counts.groupBy("lang", "level", "count")
        .agg(F.count("*").alias("features"))
        .withColumn(
            "is_kept", F.sum("features").over(count_desc_window) <= max_features
        )
        .groupBy("lang", "level")
        .agg(
            F.sum(F.col("count") * F.col("features")).alias("total"),
            F.min(F.when(F.col("is_kept"), F.col("count"))).alias("least_kept"),
        )
    )


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.levels)
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict(texts[batch_slice], model)
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return predict(F.array_join(_extract_words(), " "))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Score texts of space-separated words, looking up each distinct word only once."""
    tokens = pc.split_pattern(texts, " ")
    words = tokens.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    word_indices = words.indices.to_numpy()
    gains = _word_gains(words.dictionary, model)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values[word_indices], len(texts))

    known_counts = sum_by_text(gains.any(axis=1))
    mean_gains = np.array([sum_by_text(column) for column in gains.T]) / np.maximum(
        known_counts, 1
    )
    probability = 1 / np.exp(mean_gains - mean_gains.max(axis=0)).sum(axis=0)
    score = probability * known_counts / pc.list_value_length(tokens).to_numpy()
    best_language = pa.array(model.languages).take(mean_gains.argmax(axis=0))
    language = pc.if_else(pc.equal(texts, ""), UNDETERMINED, best_language)
    return pa.StructArray.from_arrays(
        [language, pa.array(score)], ["lang_pred", "score"]
    )


def _word_gains(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's gain per language, using the first backoff level with a match."""
    gains = np.zeros((len(words), len(model.languages)), np.float32)
    pending = np.arange(len(words))
    for level, table in model.levels.items():
        features, word_indices = _extract_features(words.take(pending), level)
        feature_indices = pc.index_in(features, table["feature"])
        word_indices = word_indices[
            feature_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        match_counts = np.bincount(word_indices, minlength=len(pending))
        entries = table.take(feature_indices.drop_null())
        gain_word_indices = word_indices[
            pc.list_parent_indices(entries["gains"]).to_numpy()
        ]
        lang_indices = pc.index_in(
            pc.list_flatten(entries["languages"]), pa.array(model.languages)
        )
        contributions = (
            pc.list_flatten(entries["gains"]).to_numpy()
            / match_counts[gain_word_indices]
        )
        np.add.at(
            gains,
            (pending[gain_word_indices], lang_indices.to_numpy()),
            contributions.astype(np.float32),
        )
        pending = pending[match_counts == 0]
    return gains


def _extract_features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features at a backoff level and the index of each feature's source word."""
    if level == _WORD_LEVEL:
        return words, np.arange(len(words))
    padded = [f" {word} " for word in words.to_pylist()]
    ngrams = pa.array(
        [
            [word[i : i + level] for i in range(len(word) - level + 1)]
            for word in padded
        ],
        pa.list_(pa.string()),
    )
    return ngrams.flatten(), pc.list_parent_indices(ngrams).to_numpy()
