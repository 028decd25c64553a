-- dedupe_last: DuckDB SQL stating what the query returns, over the input tables as views.
select symbol, fiscal_date_ending, report_type, record, source_s3_key, loaded_at from (select *, row_number() over (partition by symbol, fiscal_date_ending, report_type order by loaded_at desc, source_s3_key desc, record desc) as _r from earnings_rows) where _r = 1
