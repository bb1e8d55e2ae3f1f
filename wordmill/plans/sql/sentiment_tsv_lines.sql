WITH {tweets}
SELECT sentiment || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM lab WHERE sentiment <> 'Neutral' GROUP BY sentiment
