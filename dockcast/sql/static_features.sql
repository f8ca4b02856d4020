-- Station key and the six static features, every sheet row.
SELECT station_id, mt1, cs2, sc4, ac5, sw8, ct1 FROM stations
