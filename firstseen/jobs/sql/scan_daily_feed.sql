-- Feed v4device of 2024-03-15, every stored row and column.
SELECT * FROM checkin_legacy WHERE feed = 'v4device' AND pt = '2024-03-15'
