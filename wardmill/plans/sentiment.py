"""Sentiment analysis of articles and reviews: scoring with supplied models, training and model comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmill.functions.numbers import binarize, sigmoid
from wardmill.functions.text import words
from wardmill.functions.vectors import (
    argmax,
    array_to_columns,
    is_finite_vector,
    softmax,
)
from wardmill.models.term_classifier import TermClassifier
from wardmill.models.text import LexiconModel, TextModel, with_class, with_log_odds
from wardmill.operators.distributions import bin_counts, melt_finite
from wardmill.operators.features import train_valid_subset
from wardmill.operators.grouping import count_by, hierarchy_counts
from wardmill.operators.metrics import classification_metrics
from wardmill.operators.rows import filter_equal, filter_facets, project
from wardmill.operators.sizing import repartition_small_scan
from wardmill.plans.articles import with_keyword_sentences

# Two lexicon models that need no weights, used as defaults until trained models are supplied.
FAVOURABLE_WORDS = ("good", "better", "improved")
UNFAVOURABLE_WORDS = ("poor", "worse", "failed")
BINARY_MODEL = LexiconModel(
    "binary", {"negative": UNFAVOURABLE_WORDS, "positive": FAVOURABLE_WORDS}
)
TONE_MODEL = LexiconModel(
    "tone",
    {"positive": FAVOURABLE_WORDS, "negative": UNFAVOURABLE_WORDS, "neutral": 0.5},
)

# Logit columns and tone labels of the external models whose scores are stored with the reviews.
REVIEW_LOGITS = {"large": "large_logit", "small": "small_logit"}
TONE_LABELS = ("positive", "negative", "neutral")


def _share_of_group(count_column: str, *group_columns: str) -> Column:
    """Divide a count by its group total. Each window partition holds only a few aggregated classes or bins."""
    return F.col(count_column) / F.sum(count_column).over(
        Window.partitionBy(*group_columns)
    )


def score_abstract_views(
    abstracts: DataFrame, model: TextModel = BINARY_MODEL
) -> DataFrame:
    """Score the full abstract (``abstract_score``) and the sentences containing the search term (``group_score``)."""
    scored = with_log_odds(
        with_keyword_sentences(abstracts), "abstract_score", F.col("abstract"), model
    )
    return with_log_odds(
        scored,
        "group_score",
        F.when(F.col("n_matches") > 0, F.col("group_sentences")),
        model,
    )


def classes_by_term(
    conclusions: DataFrame, models: Sequence[TextModel] = (TONE_MODEL, BINARY_MODEL)
) -> DataFrame:
    """Count conclusions per search term and combination of predicted classes."""
    for model in models:
        conclusions = with_class(conclusions, "conclusion", model)
    counts = count_by(
        conclusions,
        ["term", *(f"{model.name}_class" for model in models)],
        n_articles="*",
    )
    return counts.withColumn("share", _share_of_group("n_articles", "term"))


def score_reviews(reviews: DataFrame, model: TextModel = BINARY_MODEL) -> DataFrame:
    """Return ``logit``, ``prob_positive`` and ``prediction`` for each review in a batch or streaming DataFrame."""
    scored = with_log_odds(reviews, "logit", F.col("sentence"), model)
    prediction = F.when(F.isnotnull("logit"), binarize("logit"))
    return project(
        scored,
        "review_id",
        "logit",
        prob_positive=sigmoid("logit"),
        prediction=prediction,
    )


def agreement_with_truth(
    reviews: DataFrame, logits: Mapping[str, str] = REVIEW_LOGITS
) -> DataFrame:
    """Return hierarchical review counts by true label, then by each binary model's predicted class."""
    counts = hierarchy_counts(reviews, ["true_label", *map(binarize, logits.values())])
    return counts.withColumnRenamed("n", "n_reviews")


def agreement_between_models(reviews: DataFrame) -> DataFrame:
    """Return hierarchical review counts and shares by tone class, then by the large binary model's class."""
    valid_reviews = reviews.filter(is_finite_vector("tone_logits", len(TONE_LABELS)))
    counts = hierarchy_counts(
        valid_reviews, [argmax("tone_logits"), binarize("large_logit")]
    )
    return project(
        counts, "path", "depth", n_reviews="n", share=_share_of_group("n", "depth")
    )


def tone_probabilities(reviews: DataFrame) -> DataFrame:
    """Return each tone's probability and the predicted class, or nulls if the stored logits are invalid."""
    valid_logits = F.when(
        is_finite_vector("tone_logits", len(TONE_LABELS)), F.col("tone_logits")
    )
    probabilities = array_to_columns(
        softmax("logits", len(TONE_LABELS)), [f"prob_{name}" for name in TONE_LABELS]
    )
    return project(
        reviews.withColumn("logits", valid_logits),
        "review_id",
        *probabilities,
        prediction=argmax("logits"),
    )


def _labelled_logits(reviews: DataFrame, logits: Mapping[str, str]) -> DataFrame:
    return melt_finite(
        reviews.filter(F.isnotnull("true_label")),
        ["true_label"],
        logits,
        "model",
        "logit",
    )


def evaluate_models(
    reviews: DataFrame, logits: Mapping[str, str] = REVIEW_LOGITS
) -> DataFrame:
    """Compute each binary model's accuracy and cross-entropy on the human-labelled reviews."""
    probabilities = F.array(1 - sigmoid("logit"), sigmoid("logit"))
    scores = _labelled_logits(reviews, logits)
    metrics = classification_metrics(
        scores, "true_label", probabilities, ["model"], binarize("logit")
    )
    return metrics.withColumnRenamed("n_rows", "n_reviews")


def score_distribution(
    reviews: DataFrame, logits: Mapping[str, str] = REVIEW_LOGITS, bins: int = 20
) -> DataFrame:
    """Compute a histogram of each model's logits per true label, using the same bins across labels."""
    counts = bin_counts(
        _labelled_logits(reviews, logits),
        "logit",
        ["model"],
        bins,
        split_by=["true_label"],
    )
    share = _share_of_group("n_values", "model", "true_label")
    return project(
        counts, "model", "true_label", "bin_no", n_reviews="n_values", share=share
    )


def fit_sentiment_classifier(reviews: DataFrame) -> TermClassifier:
    """Fit a binary classifier on the tokens of reviews that have both text and a label."""
    labelled = filter_facets(reviews, {"true_label": [0, 1]}).filter(
        F.isnotnull("sentence")
    )
    return TermClassifier.fit(
        repartition_small_scan(labelled), words("sentence"), "true_label", n_classes=2
    )


def predict_sentiment(
    df: DataFrame, text_column: str, model: TermClassifier
) -> DataFrame:
    """Replace a text column with ``prob_positive`` and ``prediction``. The other columns must form a unique key."""
    prob_positive = F.col("probabilities")[1]
    key_columns = df.drop(text_column).columns
    scored = model.classify(project(df, *key_columns, terms=words(text_column)))
    return project(
        scored,
        *key_columns,
        prob_positive=prob_positive,
        prediction=binarize(prob_positive, 0.5),
    )


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Fit a classifier on the ``train`` subset, holding out ``valid``, and score all reviews."""
    subset = F.when(
        F.col("true_label").isin(0, 1), train_valid_subset("review_id")
    ).otherwise("unlabelled")
    with_subset = project(reviews, "review_id", "sentence", "true_label", subset=subset)
    model = fit_sentiment_classifier(filter_equal(with_subset, subset="train"))
    return predict_sentiment(repartition_small_scan(with_subset), "sentence", model)


def classifier_report(classified: DataFrame) -> DataFrame:
    """Compute accuracy and cross-entropy on the training and validation subsets from ``classify_reviews``."""
    probabilities = F.array(1 - F.col("prob_positive"), "prob_positive")
    return classification_metrics(
        classified, "true_label", probabilities, ["subset"], "prediction"
    )
