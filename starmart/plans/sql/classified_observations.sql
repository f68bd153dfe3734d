-- uses: storms_by_name_dim, wind_bands
SELECT o.*, b.category, b.label AS sustained_wind_kt
FROM storms_by_name_dim o
LEFT JOIN wind_bands b
       ON o.storm_type = 'HU' AND o.max_sustained_wind_kt >= b.low
      AND (o.max_sustained_wind_kt <= b.high OR b.high IS NULL)
