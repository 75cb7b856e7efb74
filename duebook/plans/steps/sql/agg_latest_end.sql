SELECT prestacion_id AS service_id, latest_end FROM assignment_summaries
