-- uses: all_hours as rolled_up, uncompacted
SELECT * FROM uncompacted
