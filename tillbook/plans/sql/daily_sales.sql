-- include: daily_fragment
SELECT * FROM daily
