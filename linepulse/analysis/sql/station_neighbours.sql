WITH links AS ${station_links}
SELECT from_station AS station_id, to_station AS neighbour FROM links
UNION SELECT to_station, from_station FROM links
