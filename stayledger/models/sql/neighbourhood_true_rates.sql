-- uses: true_rates
SELECT * EXCLUDE (by_area, property_type, room_type, accommodates) FROM true_rates WHERE by_area
