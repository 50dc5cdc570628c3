WITH {{network_readings}}
SELECT station_id, parameter, zeit, value FROM r
WHERE parameter IN ('pm10', 'o3') AND d BETWEEN DATE '2018-03-01' AND DATE '2019-02-28'
