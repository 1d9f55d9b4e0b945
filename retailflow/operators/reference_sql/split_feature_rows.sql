-- reads: ml_features, time_split
-- The complete feature rows with their split.
SELECT f.*, s.split FROM ml_features f JOIN time_split s ON f.date = s.date
