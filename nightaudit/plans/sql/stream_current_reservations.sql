-- Each reservation's current version, once the stream has caught up.
-- uses: latest_reservation
SELECT * EXCLUDE (source_filename, versions) FROM latest_reservation
