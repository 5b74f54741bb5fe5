WITH best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
)
SELECT * FROM best_row
