WITH {{network_readings}}
SELECT station_id, d AS date, avg(value) FILTER (WHERE parameter = 'pm10') AS pm10, avg(value) FILTER (WHERE parameter = 'pm2_5') AS pm2_5, avg(value) FILTER (WHERE parameter = 'pm1') AS pm1, avg(value) FILTER (WHERE parameter = 'o3') AS o3, avg(value) FILTER (WHERE parameter = 'no2') AS no2, avg(value) FILTER (WHERE parameter = 'no') AS no, avg(value) FILTER (WHERE parameter = 'nox') AS nox, avg(value) FILTER (WHERE parameter = 'so2') AS so2, avg(value) FILTER (WHERE parameter = 'co') AS co, avg(value) FILTER (WHERE parameter = 'benzene') AS benzene, avg(value) FILTER (WHERE parameter = 'toluene') AS toluene, avg(value) FILTER (WHERE parameter = 'xylene') AS xylene, avg(value) FILTER (WHERE parameter = 'nh3') AS nh3, avg(value) FILTER (WHERE parameter = 'bc') AS bc, avg(value) FILTER (WHERE parameter = 'pn') AS pn, avg(value) FILTER (WHERE parameter = 'temp') AS temp, avg(value) FILTER (WHERE parameter = 'rh') AS rh, avg(value) FILTER (WHERE parameter = 'ws') AS ws
FROM r GROUP BY 1, 2
