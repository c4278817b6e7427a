-- Each distinct full row of the bronze record table once.
SELECT DISTINCT * FROM brewery_feed
