SELECT * RENAME (_loaded_at AS ingested_at) FROM ${stg_line_status} WHERE _loaded_at IS NOT NULL
