SELECT * FROM kept_board_flights
