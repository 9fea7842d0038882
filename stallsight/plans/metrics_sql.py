"""DuckDB SQL reference queries for the training report jobs."""

from stallsight.plans.site_sql import all_finite_sql

SAMPLE_LOSSES_SQL = f"""
SELECT DISTINCT record_id, run_id, epoch, split, batch_no, label,
       (list_position(scores, list_max(scores)) - 1)::INTEGER AS predicted_label,
       ln(list_sum(list_transform(scores, lambda score: exp(score::DOUBLE - list_max(scores)))))
           + (list_max(scores)::DOUBLE - scores[label + 1]) AS loss
FROM training_scores
WHERE label >= 0 AND label < len(scores) AND {all_finite_sql("scores")}
"""

BATCH_LOSSES_SQL = f"SELECT run_id, epoch, split, batch_no, avg(loss) AS loss FROM ({SAMPLE_LOSSES_SQL}) GROUP BY ALL"

EPOCH_METRICS_SQL = f"""
SELECT run_id, epoch, split, samples, batches, avg_batch_loss, avg_sample_loss, accuracy
FROM (
    SELECT run_id, epoch, split, count(*) AS samples, avg(loss) AS avg_sample_loss,
           avg((predicted_label = label)::DOUBLE) AS accuracy
    FROM ({SAMPLE_LOSSES_SQL})
    GROUP BY ALL
)
JOIN (
    SELECT run_id, epoch, split, count(*) AS batches, avg(loss) AS avg_batch_loss FROM ({BATCH_LOSSES_SQL}) GROUP BY ALL
)
USING (run_id, epoch, split)
"""

RUNNING_LOSS_SQL = f"""
SELECT run_id, epoch, max(batch_no) AS last_batch, (epoch - 1) * epoch_length + max(batch_no) AS step, avg(loss) AS loss
FROM (
    SELECT *, max(batch_no::BIGINT) OVER (PARTITION BY run_id) + 1 AS epoch_length FROM ({BATCH_LOSSES_SQL})
    WHERE split = 'train'
)
GROUP BY run_id, epoch, epoch_length, batch_no // 10
HAVING count(*) = 10
"""

EPOCH_REPORT_SQL = f"""
WITH epochs AS ({EPOCH_METRICS_SQL})
SELECT run_id, epoch, train.avg_batch_loss AS train_loss, train.accuracy AS train_accuracy,
       val.avg_batch_loss AS val_loss, val.accuracy AS val_accuracy,
       printf(
           'Epoch %d, Avg Train Loss: %.4f, Train Accuracy: %.4f, Validation Loss: %.4f, Validation Accuracy: %.4f',
           epoch, train.avg_batch_loss, train.accuracy, val.avg_batch_loss, val.accuracy
       ) AS line
FROM epochs train JOIN epochs val USING (run_id, epoch)
WHERE train.split = 'train' AND val.split = 'val'
"""

METRIC_SERIES_SQL = f"""
WITH epochs AS ({EPOCH_METRICS_SQL})
SELECT run_id, 'Loss/Train' AS tag, row_number() OVER (PARTITION BY run_id ORDER BY epoch, batch_no) AS step,
       loss AS value
FROM ({BATCH_LOSSES_SQL}) WHERE split = 'train'
UNION ALL SELECT run_id, 'avg training loss', epoch - 1, avg_batch_loss FROM epochs WHERE split = 'train'
UNION ALL SELECT run_id, 'train accuracy', epoch - 1, accuracy FROM epochs WHERE split = 'train'
UNION ALL SELECT run_id, 'validation loss', epoch - 1, avg_batch_loss FROM epochs WHERE split = 'val'
UNION ALL SELECT run_id, 'validation accuracy', epoch - 1, accuracy FROM epochs WHERE split = 'val'
UNION ALL SELECT run_id, 'Loss/Validation', epoch, avg_batch_loss FROM epochs WHERE split = 'val'
"""

CLASS_CONFUSION_SQL = f"""
SELECT run_id, label, predicted_label, epoch, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, predicted_label) AS share_of_predicted
FROM (SELECT * FROM ({SAMPLE_LOSSES_SQL}) WHERE split = 'val' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
GROUP BY run_id, label, predicted_label, epoch
"""

_METRIC_VALUE_PATTERN = r"([0-9]+\.[0-9]{4}|nan)"
_SHORT_LOG_LINE_PATTERN = (
    f"^([0-9]{{1,9}}),{_METRIC_VALUE_PATTERN},{_METRIC_VALUE_PATTERN}$"
)
_LONG_LOG_LINE_PATTERN = (
    f"^Epoch ([0-9]{{1,9}}), Avg Train Loss: {_METRIC_VALUE_PATTERN}, Train Accuracy: {_METRIC_VALUE_PATTERN}, "
    f"Validation Loss: {_METRIC_VALUE_PATTERN}, Validation Accuracy: {_METRIC_VALUE_PATTERN}$"
)

LOGGED_EPOCHS_SQL = rf"""
SELECT file_path, parts[1]::INTEGER AS epoch, nullif(string_split(file_path, '/')[-2], '') AS run_id,
       nullif(parts[2], 'nan')::DOUBLE AS train_loss, nullif(parts[3], 'nan')::DOUBLE AS train_accuracy,
       nullif(parts[4], 'nan')::DOUBLE AS val_loss, nullif(parts[5], 'nan')::DOUBLE AS val_accuracy
FROM (
    SELECT file_path, line_no, string_split(
        CASE WHEN regexp_matches(line, '{_SHORT_LOG_LINE_PATTERN}') THEN regexp_replace(line, '{_SHORT_LOG_LINE_PATTERN}', '\1,\2,nan,\3,nan')
             WHEN regexp_matches(line, '{_LONG_LOG_LINE_PATTERN}') THEN regexp_replace(line, '{_LONG_LOG_LINE_PATTERN}', '\1,\2,\3,\4,\5') END,
             ','
    ) AS parts
    FROM (
        SELECT file_path, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
        FROM (SELECT file_path, string_split(content, chr(10)) AS lines FROM data_files WHERE kind = 'metrics_log')
    )
)
WHERE parts IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, epoch)
"""

BEST_EPOCHS_SQL = f"""
SELECT file_path, run_id, count(*) AS epochs, max(epoch) AS last_epoch,
       first(epoch ORDER BY val_loss NULLS LAST, epoch) AS best_epoch, min(val_loss) AS best_val_loss,
       last(val_loss ORDER BY epoch) AS last_val_loss
FROM ({LOGGED_EPOCHS_SQL})
GROUP BY file_path, run_id
HAVING count(val_loss) > 0
"""
