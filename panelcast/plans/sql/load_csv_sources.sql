SELECT file_name, file_kind,
    count(*) FILTER (accepted AND NOT skipped) AS n_accepted,
    count(*) FILTER (NOT accepted AND NOT skipped) AS n_rejected,
    count(*) FILTER (skipped) AS n_skipped,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (accepted AND NOT skipped), 0)::BIGINT AS n_null_fields
FROM ${csv_fields} GROUP BY file_name, file_kind
