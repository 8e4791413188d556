-- Current files whose header is not the usual six columns in order.
, h AS (
  SELECT delivery_id, file_name, dt, header, string_split(header, ',') AS names FROM cur
  WHERE header <> 'tx_id,category,payment_method,country,amount_eur,ts'
)
SELECT delivery_id, file_name, dt, header,
       CASE WHEN len(list_filter(['tx_id','category','payment_method','country','amount_eur','ts'],
                                 lambda x: NOT list_contains(names, x))) > 0 THEN 'missing_columns'
            WHEN len(list_filter(names, lambda x: NOT list_contains(['tx_id','category','payment_method','country','amount_eur','ts'], x))) > 0
              THEN 'extra_columns'
            ELSE 'reordered' END AS drift
FROM h
