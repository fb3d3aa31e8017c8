SELECT trace_hash, block_hash, value_text, TRY_CAST(value_text AS DECIMAL(38, 0)) AS value_decimal,
       value_text::DOUBLE AS value_double, printf('%.0f', value_text::DOUBLE) <> value_text AS is_lossy
FROM (SELECT *, hex_number(value)::VARCHAR AS value_text FROM traces)
