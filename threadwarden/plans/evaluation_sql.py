"""DuckDB SQL equivalents of the queries in :mod:`threadwarden.plans.evaluation`."""

_LOGGED_PREDICTIONS_QUERY = """
    SELECT *, (list_position(logits, top) - 1)::INT AS predicted, predicted = label_id AS correct,
           list_sum([exp(logit - top) FOR logit IN logits]) AS odds,
           ln(odds) + (top - logits[label_id + 1]) AS loss
    FROM (SELECT DISTINCT *, list_max(logits) AS top FROM epoch_logits
          WHERE label_id IN (0, 1, 2) AND len(logits) = 3
            AND len([logit FOR logit IN logits IF isfinite(logit)]) = 3)"""

_SCORES_CTE = """classes AS (
    SELECT run_id, epoch, split_name, class,
           count(*) FILTER (label_id = class) AS n_true,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (correct) AS n_right
    FROM (SELECT *, unnest(list_distinct([label_id, predicted])) AS class FROM predictions)
    GROUP BY ALL),
scores AS (
    SELECT *, n_right / greatest(n_predicted, 1) AS precision_score,
           n_right / greatest(n_true, 1) AS recall_score,
           2 * n_right / (n_true + n_predicted) AS f1_score
    FROM classes)"""

_PREDICTIONS_CTE = f"predictions AS ({_LOGGED_PREDICTIONS_QUERY}), {_SCORES_CTE}"

ARGMAX_WITH_LOSS = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, epoch, row_id, predicted, correct, loss FROM predictions"""

EPOCH_METRICS = f"""
WITH {_PREDICTIONS_CTE},
batches AS (
    SELECT run_id, epoch, split_name, batch_no, count(*) AS n, avg(correct::INT) AS share_right,
           avg(loss) AS mean_loss
    FROM predictions GROUP BY ALL)
SELECT run_id, epoch, split_name, sum(n)::BIGINT AS n_rows, count(*) AS n_batches,
       weighted_avg(share_right, n) AS accuracy, weighted_avg(mean_loss, n) AS loss,
       avg(share_right) AS batch_accuracy, avg(mean_loss) AS batch_loss
FROM batches GROUP BY run_id, epoch, split_name"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE},
cells AS (
    SELECT run_id, epoch, split_name, (cell // 3)::INT AS label_id, (cell % 3)::INT AS predicted
    FROM (SELECT DISTINCT run_id, epoch, split_name, unnest(range(9)) AS cell FROM classes))
SELECT run_id, epoch, split_name, label_id AS true_label, predicted, count(row_id) AS n
FROM cells LEFT JOIN predictions USING (run_id, epoch, split_name, label_id, predicted)
GROUP BY ALL"""

_REPORT_QUERY = """
SELECT run_id, epoch, split_name, class::TEXT AS class_name, precision_score, recall_score,
       f1_score, n_true
FROM scores
UNION ALL
SELECT run_id, epoch, split_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(n_true)::BIGINT
FROM scores GROUP BY run_id, epoch, split_name
UNION ALL
SELECT run_id, epoch, split_name, 'weighted', weighted_avg(precision_score, n_true),
       weighted_avg(recall_score, n_true), weighted_avg(f1_score, n_true), sum(n_true)::BIGINT
FROM scores GROUP BY run_id, epoch, split_name"""

CLASSIFICATION_REPORT = f"WITH {_PREDICTIONS_CTE} {_REPORT_QUERY}"

CLASSIFICATION_REPORT_COMPAT = f"""
WITH predictions AS (
    SELECT * REPLACE (predicted AS label_id, label_id AS predicted) FROM ({_LOGGED_PREDICTIONS_QUERY})),
{_SCORES_CTE} {_REPORT_QUERY}"""

SELECT_BEST_EPOCH = f"""
WITH {_PREDICTIONS_CTE},
history AS (
    SELECT *, round(macro_f1, 9) > coalesce(max(round(macro_f1, 9)) OVER earlier, 0) AS saved
    FROM (SELECT run_id, epoch, avg(f1_score) AS macro_f1
          FROM scores WHERE split_name = 'dev' GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, saved AND epoch = max(epoch) OVER (PARTITION BY run_id, saved) AS best FROM history"""

BEST_EPOCH_TEST_ERRORS = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, row_id, epoch, p.label_id, predicted, 1 / odds AS confidence, free_text
FROM predictions p
JOIN ({SELECT_BEST_EPOCH}) USING (run_id, epoch)
LEFT JOIN labeled_comments USING (row_id)
WHERE best AND p.split_name = 'test' AND NOT correct"""
