-- raw_price_upsert: DuckDB SQL stating what the query returns, over the input tables as views.
select symbol, date, record, source_s3_key, loaded_at from (select *, row_number() over (partition by symbol, date order by loaded_at desc, source_s3_key desc, record desc) as _r from price_rows) where _r = 1
