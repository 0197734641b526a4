SELECT * FROM merged_flights
