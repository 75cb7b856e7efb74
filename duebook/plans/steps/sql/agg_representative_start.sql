SELECT prestacion_id AS service_id, earliest_start FROM assignment_summaries
