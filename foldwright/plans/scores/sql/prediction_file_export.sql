WITH final AS (
    SELECT * FROM prediction_log
    WHERE len(scores) = 2
    QUALIFY row_number() OVER (PARTITION BY task, model, case_id ORDER BY epoch DESC) = 1
)
SELECT task, model, case_id AS id, round(scores[2]::VARCHAR::DECIMAL(38, 30), 6)::VARCHAR AS target FROM final
