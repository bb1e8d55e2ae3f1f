WITH {tweets},
once AS (SELECT file, line_no, any_value(sentiment) AS sentiment FROM lab GROUP BY file, line_no)
SELECT sentiment, count(*)::BIGINT AS n FROM once WHERE sentiment <> 'Neutral' GROUP BY sentiment
