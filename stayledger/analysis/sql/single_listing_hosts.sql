SELECT count(*) FILTER (listings = 1) AS single_listing_hosts
FROM (SELECT count(DISTINCT listing_id) AS listings FROM listings_raw
      WHERE scraped_date >= DATE '2020-05-01' AND scraped_date < DATE '2021-05-01' GROUP BY host_id)
