-- City keys and the 2021 orders_rank columns of the wide city commerce table.
SELECT city_id, state_abbrev, COLUMNS('^orders_rank_[a-z]+21$') FROM city_commerce_wide
