"""Reference DuckDB SQL for ``queries.sentiment``. Tests compare each query's result with its SQL equivalent."""


def _predicted_class_sql(logit_col: str) -> str:
    return f"if({logit_col} > 0 AND NOT isnan({logit_col}), 1, 0)"


_TONES = """
WITH tones AS (
    SELECT *, CASE WHEN len(tone_logits) = 3 AND len([x FOR x IN tone_logits IF isfinite(x)]) = 3
                   THEN tone_logits END AS logits,
           (list_position(logits, list_max(logits)) - 1)::INT AS tone
    FROM labelled_reviews
)"""

_LOGITS = """
WITH logits AS (
    FROM (
        SELECT true_label, unnest(['large', 'small']) AS model, unnest([large_logit, small_logit]) AS logit
        FROM labelled_reviews
    ) WHERE isfinite(logit) AND true_label IS NOT NULL
)"""

REVIEWS_CSV_INFERRED = """
SELECT review_id, nullif(sentence, '') AS sentence, true_label,
       CASE WHEN isfinite(large_logit) THEN large_logit END AS large_logit
FROM labelled_reviews"""

COMPARE_MODELS_WITH_TRUTH = f"""
SELECT array_to_string(classes[1:depth], '/') AS path, depth, count(*) AS n_reviews
FROM (
    SELECT [true_label, {_predicted_class_sql("large_logit")}, {_predicted_class_sql("small_logit")}] AS classes,
           unnest([1, 2, 3]) AS depth
    FROM labelled_reviews WHERE true_label IS NOT NULL
) GROUP BY ALL"""

COMPARE_MODEL_CLASSES = f"""{_TONES}
SELECT array_to_string(classes[1:depth], '/') AS path, depth, count(*) AS n_reviews,
       count(*) / (SELECT count(tone) FROM tones) AS share
FROM (
    SELECT [tone, {_predicted_class_sql("large_logit")}] AS classes, unnest([1, 2]) AS depth
    FROM tones WHERE tone IS NOT NULL
) GROUP BY path, depth"""

TONE_PROBABILITIES = f"""{_TONES}
SELECT review_id, weights[1] / list_sum(weights) AS prob_positive, weights[2] / list_sum(weights) AS prob_negative,
       weights[3] / list_sum(weights) AS prob_neutral, tone AS prediction
FROM (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS weights FROM tones)"""

MODEL_ACCURACY_AND_LOSS = f"""{_LOGITS}
SELECT model, count(*) AS n_reviews, avg(((logit > 0)::INT = true_label)::INT) AS accuracy,
       avg(-ln(least(greatest(if(true_label = 1, p, 1 - p), 1e-7), 1 - 1e-7))) AS cross_entropy
FROM (SELECT *, 1 / (1 + exp(-logit)) AS p FROM logits WHERE true_label IN (0, 1)) GROUP BY model"""

REVIEW_SCORE_DISTRIBUTION = f"""{_LOGITS}, binned AS (
    SELECT model, true_label, if(hi > lo, least(floor(20 * (logit - lo) / (hi - lo)), 19), 0)::INT AS bin_no
    FROM logits JOIN (SELECT model, min(logit) AS lo, max(logit) AS hi FROM logits GROUP BY ALL) USING (model)
)
SELECT *, count(*) AS n_reviews, count(*) / sum(count(*)) OVER (PARTITION BY model, true_label) AS share
FROM binned GROUP BY model, true_label, bin_no"""

STREAM_REVIEW_SCORING = """
SELECT review_id,
       (len([w FOR w IN words IF lower(w) IN ('good', 'better', 'improved')])
        - len([w FOR w IN words IF lower(w) IN ('poor', 'worse', 'failed')]))::DOUBLE AS logit,
       1 / (1 + exp(-logit)) AS prob_positive, (logit > 0)::INT AS prediction
FROM (SELECT review_id, regexp_extract_all(sentence, '[A-Za-z]+') AS words FROM labelled_reviews)"""
