SELECT * FROM ${station_league_table} WHERE table_position <= 20
