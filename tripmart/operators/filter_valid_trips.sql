SELECT * EXCLUDE (p_utc, d_utc) FROM facts
