SELECT patient_id, condition_type, gap_closed_30d AS label, n_unique_providers_12mo
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, condition_type
                                   ORDER BY labelled_at DESC NULLS LAST, gap_closed_30d DESC NULLS LAST,
                                            n_unique_providers_12mo DESC NULLS LAST) AS rn
      FROM gap_labels)
WHERE rn = 1
