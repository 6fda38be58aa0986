SELECT * RENAME (_loaded_at AS ingested_at) FROM ${stg_station_disruptions} WHERE _loaded_at IS NOT NULL
