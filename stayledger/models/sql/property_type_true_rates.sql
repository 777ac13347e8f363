-- uses: true_rates
SELECT * EXCLUDE (by_area, listing_neighbourhood) FROM true_rates WHERE NOT by_area
